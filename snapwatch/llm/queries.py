"""Queries that run each operator with its production parameters, given `(spark, data_dir)`."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    floor,
    lit,
    log2,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from snapwatch.llm.contamination import find_contamination
from snapwatch.llm.learning import in_fold
from snapwatch.llm.mixing import Mixer, cyclic_weights
from snapwatch.llm.neighbours import NeighbourIndex
from snapwatch.llm.quality import QualityModel, train_quality_model
from snapwatch.llm.shards import write_training_shards
from snapwatch.llm.simhash import find_near_duplicate_groups
from snapwatch.llm.substrings import remove_repeated_passages
from snapwatch.llm.toxicity import train_toxicity_model
from snapwatch.llm.vocabulary import Vocabulary
from snapwatch.session import new_scratch_path

REPEATED_WINDOW_WORDS = 20
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_PASSES = 2
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 2
HELD_OUT_FOLD, N_FOLDS = 2, 4
MIN_QUALITY, MIN_TOXICITY = 0.7, 0.3
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
QUERY_ID_STEP, N_NEIGHBOURS = 50, 5
BENCHMARK_WINDOW_WORDS = 10

# Naive DuckDB reference implementations of two of the queries, run over views of the tables.
SUBSTRING_DEDUP_SQL = (files(__package__) / "sql/substring_dedup.sql").read_text(
    encoding="utf-8"
)
DECONTAMINATION_SQL = (files(__package__) / "sql/decontamination.sql").read_text(
    encoding="utf-8"
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage, and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    normalised_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(docs, REPEATED_WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def build_source_mixer(docs: DataFrame) -> Mixer:
    """Build a `Mixer` over `docs` with source weights that cycle through 5, 2, 1."""
    return Mixer(docs, cyclic_weights(SOURCE_WEIGHTS), MAX_PASSES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    mixer = build_source_mixer(read_corpus_table(spark, data_dir, "documents"))
    return mixer.allocation(MIX_BUDGET).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train on all but the held-out fold, with log2-bucketed `n_chars` as the only metadata."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = _read_training_labels(spark, data_dir, "quality")
    return train_quality_model(docs, labels, metadata=[floor(log2("n_chars"))])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _predict_labels(
        docs, build_quality_model(spark, data_dir).score(), MIN_QUALITY
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _predict_labels(docs, model.score(), MIN_TOXICITY)


def write_shards_to_shared_folder(docs: DataFrame) -> DataFrame:
    """Write `docs` as training shards to a new folder. Return the index with a `folder` column."""
    path = new_scratch_path(docs.sparkSession, "shards")
    index = write_training_shards(docs, path, Vocabulary(VOCABULARY_FILE))
    return index.withColumn("folder", lit(path))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary shards of shuffled token sequences. Return one row per sequence."""
    return write_shards_to_shared_folder(
        read_corpus_table(spark, data_dir, "documents")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for every 50th id."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return NeighbourIndex(embeddings).search_with_recall(queries, N_NEIGHBOURS)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, BENCHMARK_WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(HELD_OUT_FOLD, N_FOLDS)
    )
    return labels.select("doc_id", col(label_col).alias("label"))


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    held_out = in_fold(HELD_OUT_FOLD, N_FOLDS).alias("held_out")
    scored = docs.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
