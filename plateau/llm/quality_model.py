"""Scoring document quality with a factorisation machine.

The machine sees hashed words, measures of the text's structure and the length
the table states for it, and learns a weight for each of these features and a
low-rank interaction for every two. A score needs one pass over a document's
features: the sum over all pairs equals half the difference between the square
of the features' weighted sum and the sum of their squares, per factor.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.llm.text import has_word, let, words
from plateau.session import stage_table

WORD_BUCKETS = 1 << 9
FACTORS = 4
TRAINING_ROWS = 10_000
CUT = 0.7


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))


def _squashed(value: Column, scale: float) -> Column:
    """Map a count or length to 0..1, half way at ``scale``."""
    return value / (value + F.lit(scale))


def with_features(documents: DataFrame) -> DataFrame:
    """Add ``words`` and the text measures that the machine reads, all between 0 and 1."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.length(text)

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    lines = F.filter(F.split(text, "\n"), has_word)
    stated = F.coalesce(F.col("n_chars").cast("double"), F.lit(0.0))
    tokens = F.col("words")
    return documents.withColumn("words", F.transform(words(text), F.lower)).withColumns({
        "m_words": _squashed(F.size(tokens), 100.0),
        "m_distinct": _share(F.size(F.array_distinct(tokens)), F.size(tokens)),
        "m_word_length": _squashed(_share(size, F.size(tokens)), 6.0),
        "m_upper": _share(count(r"\p{Lu}"), size),
        "m_symbols": _share(count(r"[#*$%&|<>]"), F.size(tokens)) / 4,
        "m_marks": _share(count(r"[!?]"), F.size(tokens)) / 4,
        "m_digits": _share(count(r"[0-9]"), size),
        "m_stops": _share(count(r"[.,]"), F.size(tokens)),
        "m_echoes": let(tokens, lambda w: _share(F.size(F.filter(w, lambda word, i: word == F.get(w, i - 1))), F.size(w))),
        "m_repeated_lines": let(lines, lambda l: 1 - _share(F.size(F.array_distinct(l)), F.size(l))),
        "m_stated_length": _squashed(stated, 1000.0)})


MEASURES = ("m_words", "m_distinct", "m_word_length", "m_upper", "m_symbols", "m_marks", "m_digits", "m_stops",
            "m_echoes", "m_repeated_lines", "m_stated_length")


def fit_quality_model(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> PipelineModel:
    """Fit on labelled documents: ``labels`` has ``doc_id`` and ``label`` (0 or 1).

    At most about ``training_rows`` labels are used, chosen by a hash of the
    document's id. Rows with a NULL label are ignored; both labels must occur.
    """
    labels = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("double"))
    share = training_rows / max(labels.count(), 1)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(share, 1.0) * 1_000_000))
    rows = with_features(documents.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id"))
    train = stage_table(rows.select("label", "words", *MEASURES), "quality-training")
    stages = [HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_BUCKETS),
              Normalizer(inputCol="counts", outputCol="frequencies"),
              VectorAssembler(inputCols=["frequencies", *MEASURES], outputCol="features")]
    machine = FMClassifier(factorSize=FACTORS, maxIter=60, stepSize=0.1, regParam=0.01, seed=11)
    features = Pipeline(stages=stages).fit(train)
    prepared = stage_table(features.transform(train).select("label", "features"), "quality-features")
    return PipelineModel([*features.stages, machine.fit(prepared)])


def quality_scores(documents: DataFrame, model: PipelineModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``CUT`` on).

    ``documents`` needs ``doc_id``, ``text`` and ``n_chars``; other columns are
    ignored. NULL texts score like empty ones. Repeated rows stay repeated; an
    empty table gives an empty result.
    """
    scored = model.transform(with_features(documents.select("doc_id", "text", "n_chars")))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def _remainder(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 4


def quality_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model that never saw the labels of a fourth of them."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality_model(documents, labels.where(_remainder(F.col("doc_id")) != 2))
    return quality_scores(documents, model).select(
        "doc_id", (_remainder(F.col("doc_id")) == 2).alias("held_out"), "score", "predicted")
