"""Prepare training tokens from raw documents: filter toxic text, remove near duplicates, mix sources and tokenize.

spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from voltmart.llm import jobs
from voltmart.session import build_session
from voltmart.sources.storage import resolve_output_dir
from voltmart.sources.tables import table_path

STAGES = [
    ("toxicity", jobs.remove_toxic),
    ("near_duplicates", jobs.remove_near_duplicates),
    ("mixing", jobs.mix_documents),
    ("bpe", jobs.encode_documents),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``. Each stage reads the previous stage's Parquet output.

    Output tables are named after their stages and must not already exist. If ``out_dir`` is omitted, they
    are written to a new directory under ``spark.checkpoint.dir``.
    """
    output_root = resolve_output_dir(spark, out_dir, "corpus")
    documents_df = spark.read.parquet(table_path(sf_dir, "documents"))
    for stage_name, stage_fn in STAGES:
        result_df = stage_fn(spark, documents_df, sf_dir)
        result_df.write.parquet(f"{output_root}/{stage_name}")
        documents_df = spark.read.schema(result_df.schema).parquet(
            f"{output_root}/{stage_name}"
        )
    return documents_df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the stages' tables")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.out_dir)
