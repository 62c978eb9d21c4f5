"""The corpus pipeline: from raw documents to a cleaned, deduplicated and mixed training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.llm import decontamination, mixing, ranking, secrets, simhash
from taxilens.llm.common import read_table, stage

#: Name and function of each stage, in order.  A stage takes all documents that the one before it kept;
#: all but the last return the columns of the documents table.
STAGES = [
    ("quality classifier", ranking.keep_good_documents),
    ("near duplicates", simhash.keep_one_per_component),
    ("benchmark decontamination", decontamination.drop_contaminated),
    ("secret scan", secrets.mask_document_secrets),
    ("source mix", mixing.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written to the shared folder before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
