"""From raw documents to a training mix.

Each stage takes (spark, docs, folder) and returns documents with the same
columns; ``run`` stores every stage's result in the shared checkpoint folder, so
that a stage starts from finished files and lost executors repeat one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ballotspark.llm import decontaminate, language, line_duplicates, mixing, near_duplicates
from ballotspark.llm.common import noting_scratch, read_table, release_scratch, stored

_finished: list[str] = []


def _releasing(stage: Callable) -> Callable:
    """``stage``, which first deletes the scratch tables of the stage before it.

    So the result of one stage must be stored before the next one is called.
    """

    def begin(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        release_scratch(spark, _finished)
        with noting_scratch(_finished):
            return stage(spark, docs, folder)

    return begin


STAGES = [
    ("language identification", _releasing(language.keep_identified)),
    ("line deduplication", _releasing(line_duplicates.keep_first_lines)),
    ("near-duplicate removal", _releasing(near_duplicates.keep_one_of_each)),
    ("benchmark decontamination", _releasing(decontaminate.keep_uncontaminated)),
    ("source mixing", _releasing(mixing.repeat_to_mix)),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
