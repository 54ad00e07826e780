"""credence: rate the credibility of social-media posts with Spark.

The package searches a store of captured posts, extracts text, engagement and
author features, trains and compares classifiers, scores posts with a
plain-English explanation of each decision-tree verdict, turns reader votes into
training data and reports top searches, recent searches and trends by place.

Every public function takes and returns DataFrames (or takes a SparkSession and
a folder of tables), so the whole flow stays one lazy Spark plan until a job
writes or collects a model-sized result.
"""

__version__ = "0.1.0"
