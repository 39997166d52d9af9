"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last return the same columns as ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from beatbook.llm import queries
from beatbook.llm.jaccard import drop_near_duplicates
from beatbook.llm.language import filter_by_language
from beatbook.llm.language_model import train_language_model
from beatbook.llm.mixing import sample_mixture, plan_mixture
from beatbook.llm.packing import pack_pieces
from beatbook.llm.stages import workspace
from beatbook.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently identified as one of the corpus languages."""
    return filter_by_language(docs, train_language_model(docs), host_column="source")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs, words_per_shingle=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with format-preserving pseudonyms."""
    return queries.pseudonymize_documents(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target weight, sampling without replacement."""
    model = queries.train_corpus_domain_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return sample_mixture(
        docs, plan_mixture(docs, model, queries.DOMAIN_WEIGHTS, max_rate=1.0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk of token ``ids`` a sequence and an offset in it."""
    return pack_pieces(queries.tokenize_with_checksums(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    with workspace(spark) as store:
        for _, stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
