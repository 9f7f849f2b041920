"""Turn the documents table into packed training sequences.

Each stage takes the documents that the stage before it kept. The result of a stage
is written as Parquet below the shared checkpoint folder and read again, so a lost
executor costs one stage at most and no stage recomputes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartpath.llm.decontaminate import without_benchmark_text
from cartpath.llm.jaccard_join import one_per_class
from cartpath.llm.language import in_known_language
from cartpath.llm.line_chunks import without_repeated_lines
from cartpath.llm.packing import packed_sequences
from cartpath.llm.tables import DOCUMENT_COLUMNS, read_table
from cartpath.session import new_work_dir

STAGES = [
    ("language_id", in_known_language),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", one_per_class),
    ("benchmark_decontamination", without_benchmark_text),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return where each token piece was packed."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents").select(*DOCUMENT_COLUMNS)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
