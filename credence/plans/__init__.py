"""Jobs built from the operators: training, model versions, scoring and reports."""
