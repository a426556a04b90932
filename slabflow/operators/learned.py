"""Colour labels learned from names, for catalog rows that neither a keyword nor a
photo could colour.

Rows coloured by a name keyword or by their photo are the training set: the photo
labels in particular teach words that no keyword covers (other languages, trade names).
Names are tokenized and hashed into term counts, and a multinomial naive Bayes model is
fitted. Training is one distributed pass that sums term counts per label, and scoring is
a per-row vector product, so both scale with the catalog without collecting it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from slabflow.session import checkpoint


def color_model(num_features: int = 1 << 16, smoothing: float = 1.0) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="name", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=num_features),
        StringIndexer(inputCol="color", outputCol="_label", handleInvalid="skip"),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                   probabilityCol="_probability", rawPredictionCol="_raw", modelType="multinomial",
                   smoothing=smoothing),
    ])


def fit_color_model(labeled: DataFrame, **kwargs) -> PipelineModel:
    """Fit on rows with ``name`` and a non-empty ``color``."""
    train = labeled.filter(F.col("color") != "").select(F.coalesce("name", F.lit("")).alias("name"), "color")
    return color_model(**kwargs).fit(train)


def predict_colors(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_color`` and its ``probability`` to rows with ``name``."""
    labels = model.stages[2].labels
    scored = model.transform(rows.withColumn("name", F.coalesce("name", F.lit(""))).withColumn("color", F.lit(labels[0])))
    out = IndexToString(inputCol="_prediction", outputCol="predicted_color", labels=labels).transform(scored)
    return out.withColumn("probability", F.array_max(vector_to_array("_probability"))).drop(
        "_tokens", "_features", "_label", "_prediction", "_probability", "_raw", "color")


def learned_color_from_name(colored: DataFrame) -> DataFrame:
    """Predicted colours for rows of a coloured catalog (``color_source`` 'none').

    Without any coloured row there is nothing to learn from, and no row is returned.
    """
    # Read by each pass of the fit and again for scoring; without this, each would decode all photos.
    colored = checkpoint(colored.select("seq", "card_url", "name", "color", "color_source"))
    known = colored.filter((F.col("color_source") != "none") & (F.col("color") != ""))
    todo = colored.filter(F.col("color_source") == "none").select("seq", "card_url", "name")
    if known.isEmpty():
        return todo.select("seq", "card_url", "name", F.lit("").alias("predicted_color"), F.lit(0.0).alias("probability")).limit(0)
    model = fit_color_model(known)
    return predict_colors(model, todo).select("seq", "card_url", "name", "predicted_color", "probability")
