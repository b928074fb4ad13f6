"""TF-IDF features and an L2-regularised logistic regression classifier on Spark ML.

Vocabulary: the 1,000 terms with the highest total count over the training
texts (ties to the alphabetically smaller term), indexed in alphabetical order.
Weights: raw term count x idf, idf = ln((1 + n) / (1 + df)) + 1, then the
vector is scaled to unit Euclidean length.  Spark's own IDF has no "+ 1", so the
weights are computed here and applied with ElementwiseProduct.

The model minimises 0.5 |w|^2 + sum of log-losses (intercept unpenalised).
Spark's objective is mean log-loss + regParam / 2 |w|^2, so regParam = 1 / n
gives the same minimiser.

Term statistics are one explode and one aggregate by term; at most 1,000 vocabulary rows are
brought to the driver to build the vectorizer, and each solver iteration is one
distributed aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baitscan import config


def tokens(text: Column | str) -> Column:
    """Maximal runs of two or more Unicode letters, digits or underscores of the lower-cased text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.regexp_extract_all(F.lower(t), F.lit(config.TOKEN_PATTERN), 0), F.array().cast("array<string>")
    )


def vocabulary(train: DataFrame, text: str = "text", size: int = config.VOCABULARY_SIZE) -> DataFrame:
    """term, term_index, total_count, doc_freq, idf for the ``size`` most frequent terms."""
    n_docs = train.agg(F.count(F.lit(1))).scalar()
    # In a sorted text, a term differs from its predecessor only where it occurs first.
    docs = train.select(F.array_sort(tokens(text)).alias("_tokens"))
    terms = docs.select("_tokens", F.posexplode("_tokens").alias("_i", "term"))
    is_first = ~F.col("term").eqNullSafe(F.get("_tokens", F.col("_i") - 1))
    stats = terms.select("term", is_first.alias("_first")).groupBy("term").agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if("_first").alias("doc_freq")
    )
    top = stats.orderBy(F.desc("total_count"), F.asc("term")).limit(size)
    # At most ``size`` rows, so one ordered window is cheap.
    indexed = top.withColumn("term_index", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)
    return indexed.select("term", "term_index", "total_count", "doc_freq", idf.alias("idf"))


VOCABULARY_SCHEMA = "term string, term_index int, total_count bigint, doc_freq bigint, idf double"


@dataclass
class Vocabulary:
    """The fitted vocabulary on the driver: at most ``VOCABULARY_SIZE`` rows."""

    rows: list[tuple]

    @classmethod
    def collect(cls, vocab: DataFrame) -> Vocabulary:
        got = vocab.select("term", "term_index", "total_count", "doc_freq", "idf").orderBy("term_index").collect()
        return cls([tuple(r) for r in got])

    @property
    def terms(self) -> list[str]:
        return [r[0] for r in self.rows]

    @property
    def idf(self) -> list[float]:
        return [float(r[4]) for r in self.rows]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, VOCABULARY_SCHEMA)


def featurizer(vocab: Vocabulary, tokens_col: str = "_tokens", output: str = "features") -> list:
    """Pipeline stages from a token array to the unit-length TF-IDF vector."""
    counts = CountVectorizerModel.from_vocabulary(vocab.terms or ["\u0000"], inputCol=tokens_col, outputCol="_tf")
    weights = vocab.idf or [0.0]
    scale = ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="_tf", outputCol="_tfidf")
    unit = Normalizer(p=2.0, inputCol="_tfidf", outputCol=output)
    return [counts, scale, unit]


def with_tokens(df: DataFrame, text: str = "text") -> DataFrame:
    return df.withColumn("_tokens", tokens(text))


def sparse_entries(features: str = "features") -> list[Column]:
    """term_indices and values of the non-zero entries, ascending by index."""
    vector = F.unwrap_udt(features)
    return [vector["indices"].alias("term_indices"), vector["values"].alias("values")]


def fit_classifier(
    spark: SparkSession,
    train: DataFrame,
    text: str = "text",
    label: str = "label",
    max_iter: int = 500,
    tol: float = 1e-10,
) -> tuple[PipelineModel, DataFrame]:
    """Fit vocabulary, TF-IDF and logistic regression on ``train``; returns (model, vocabulary table)."""
    vocab = Vocabulary.collect(vocabulary(train, text))
    n_train = train.count()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="_label",
        regParam=1.0 / max(n_train, 1),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    pipeline = Pipeline(stages=[*featurizer(vocab), lr])
    prepared = with_tokens(train, text).withColumn("_label", F.col(label).cast("double"))
    model = pipeline.fit(prepared)
    return model, vocab.to_frame(spark)


def predict(model: PipelineModel, df: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``probability`` of class 1 and ``predicted`` (1 when probability > threshold)."""
    scored = model.transform(with_tokens(df, text))
    p1 = vector_to_array(F.col("probability"))[1]
    out = scored.withColumn("_p1", p1)
    drop = [c for c in ("_tokens", "_tf", "_tfidf", "features", "rawPrediction", "probability", "prediction")
            if c in out.columns]
    return (
        out.drop(*drop)
        .withColumnRenamed("_p1", "probability")
        .withColumn("predicted", F.when(F.col("probability") > threshold, 1).otherwise(0))
    )


def coefficients(spark: SparkSession, model: PipelineModel, vocab_df: DataFrame) -> DataFrame:
    """One row per vocabulary term with its coefficient, plus a null-term row with the intercept."""
    lr = model.stages[-1]
    weights = lr.coefficients.toArray().tolist()
    terms = [r.term for r in vocab_df.orderBy("term_index").select("term").collect()]
    rows = [(t, float(w)) for t, w in zip(terms, weights)] + [(None, float(lr.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def training_fingerprint(train: DataFrame, text: str = "text", label: str = "label") -> str:
    """A short key for the content of a training set, independent of row order.

    One small aggregate: the row count with an XOR and a modular sum of 64-bit
    row hashes.  Any change to a text or a label changes the key.
    """
    h = F.xxhash64(F.col(text), F.col(label))
    row = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(h).alias("x"),
        F.sum(F.pmod(h, F.lit(2_147_483_647)).cast("decimal(38,0)")).alias("s"),
    ).first()
    return f"{row.n}-{(row.x or 0) & 0xFFFFFFFFFFFFFFFF:016x}-{int(row.s or 0):x}"


FIT_SETTINGS = f"v{config.VOCABULARY_SIZE}-tol1e-10-it500"
