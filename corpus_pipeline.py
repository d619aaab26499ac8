"""Convert raw documents into training shards using the `snapwatch.llm` operators.

    python corpus_pipeline.py DATA_DIR

`DATA_DIR` contains `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Every stage
except the last preserves its input columns, regardless of their names. Null text is treated as
empty, and an empty input table passes through all stages and produces an empty index.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from snapwatch.llm import queries
from snapwatch.llm.contamination import drop_contaminated
from snapwatch.llm.simhash import drop_near_duplicates
from snapwatch.session import build_session, materialize_to_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Duplicates are all kept or all dropped."""
    return queries.build_quality_model(spark, data_dir).keep_good(
        docs, queries.MIN_QUALITY
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group, keeping a single copy of the row with the smallest id."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark n-gram. Duplicates are all kept or all dropped."""
    benchmark = queries.read_corpus_table(spark, data_dir, "benchmark")
    return drop_contaminated(docs, benchmark, queries.BENCHMARK_WINDOW_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to meet its target."""
    return queries.build_source_mixer(docs).mixed(queries.MIX_BUDGET)


def write_token_shards(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Write all rows, including duplicates, as binary shards and return one row per sequence."""
    return queries.write_shards_to_shared_folder(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materializing each output as a Parquet table."""
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_table(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("data_dir")
    index = run(build_session(), parser.parse_args().data_dir)
    index.groupBy("folder").agg(count("slot"), F.sum("n_tokens")).show(truncate=False)
