"""Reader labels: 'verified' means a reader judged the post credible (class 1)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from credence.functions.text import strip_space

VERIFIED, UNVERIFIED = "verified", "unverified"


def clean_label(c: Column) -> Column:
    """Trimmed, lower-cased label text, or NULL when it is not one of the two labels."""
    t = F.lower(strip_space(c))
    return F.when(t.isin(VERIFIED, UNVERIFIED), t)


def label_index(c: Column) -> Column:
    """'verified' is 1, 'unverified' 0, anything else NULL.

    The mapping is fixed: it never depends on which label is more frequent.
    """
    t = clean_label(c)
    return F.when(t == VERIFIED, F.lit(1)).when(t == UNVERIFIED, F.lit(0))


def resolve_vote(prediction: Column, change: Column) -> Column:
    """Label a reader's vote: agreeing keeps the shown class, disagreeing flips it."""
    return F.when(prediction.isNull() | change.isNull(), F.lit(None).cast("string")) \
        .when((prediction == 1.0) != change, F.lit(VERIFIED)).otherwise(F.lit(UNVERIFIED))


def verdict(prediction: Column) -> Column:
    """The word readers see: 0 is 'uncredible', any other value 'credible'."""
    return F.when(prediction.isNull(), F.lit(None).cast("string")) \
        .when(prediction == 0, F.lit("uncredible")).otherwise(F.lit("credible"))
