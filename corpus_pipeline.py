"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, mask PII, and mix the sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. The first stage drops texts that are null or have no words; later stages pass them through when run
alone. Texts are never truncated, extra columns and nulls in other columns are preserved, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gatelag.llm.decontamination import remove_contaminated
from gatelag.llm.jaccard_join import drop_near_duplicates
from gatelag.llm.mixing import mix_sources, compute_temperature_weights
from gatelag.llm.personal_data import fit_tagger, mask_personal_data
from gatelag.llm.personal_data_examples import generate_synthetic_examples
from gatelag.llm.quality import fit_quality_model, filter_by_quality
from gatelag.llm.queries import read_corpus_table
from gatelag.sources.scratch import ScratchTables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and drop those it rejects. Identical texts get the same result."""
    return filter_by_quality(docs, fit_quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each group of exact and near duplicates, and one copy of duplicate rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all documents, including duplicates, that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` in every row, and recompute ``n_chars``."""
    masked_df = mask_personal_data(docs, fit_tagger(generate_synthetic_examples(spark)))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``position`` in a mixture that weights each source by the square root of its size.

    Documents beyond a source's quota are dropped. Schedule columns overwrite input columns with the same names.
    """
    return mix_sources(docs, compute_temperature_weights(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor only reruns that
    executor's tasks. A checkpoint is deleted once the next stage has been written.
    """
    docs = read_corpus_table(spark, sf_dir)
    previous_scratch = ScratchTables()
    for name, stage in STAGES:
        current_scratch = ScratchTables()
        docs = current_scratch.store(stage(spark, docs, sf_dir), name)
        previous_scratch.release()
        previous_scratch = current_scratch
    return docs
