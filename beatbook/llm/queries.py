"""Queries that run each operator with production settings on a directory of corpus tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored
as ``NAME.parquet``.
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from beatbook.functions import to_aliased_columns
from beatbook.llm import urls
from beatbook.llm.domain_model import DomainModel, train_domain_model
from beatbook.llm.inner_product import find_top_inner_products
from beatbook.llm.jaccard import cluster_near_duplicates
from beatbook.llm.language import identify_languages, is_accepted
from beatbook.llm.language_model import train_language_model
from beatbook.llm.mixing import plan_mixture
from beatbook.llm.neighbours import build_graph_index, search_graph_index
from beatbook.llm.packing import pack_pieces
from beatbook.llm.pseudonyms import pseudonymize
from beatbook.llm.secret_scan import DETECTORS, find_secret_spans
from beatbook.llm.tokens import tokenize_into_pieces
from beatbook.llm.url_filter import classify_urls, mine_block_rules
from beatbook.llm.warc import read_records, write_archives
from beatbook.operators.joins import join_lookup
from beatbook.sources.scratch import materialize, create_scratch_dir

SEQUENCE_LENGTH = 4096
TOKENIZER_NAME = "word_bpe_49k.json"
DOMAIN_WEIGHTS = {"clean": 0.9, "low_quality": 0.07, "toxic": 0.03}
LISTED_URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
PSEUDONYM_KEY_SETTING = "spark.beatbook.pseudonyms.secret"

_QUERY_PREDICATE = "vec_id % 100 = 0"
_DEV_PSEUDONYM_KEY = "for trial runs only"
_LOG = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 other embeddings by inner product for every 100th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_top_inner_products(embeddings, embeddings.filter(_QUERY_PREDICATE))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 approximate nearest neighbours of every 100th embedding by graph search."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_graph_index(
        build_graph_index(embeddings), embeddings.filter(_QUERY_PREDICATE)
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add an ``ids_crc32`` checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_LENGTH)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = tokenize_with_checksums(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The trailing number in a URL's path is the id of the page's document. Block rules are mined from
    pages with a labelled document; toxic and low-quality documents count as unwanted.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id_expr = f"regexp_extract({urls.extract_path('url')}, '/([0-9]+)[^/0-9]*/?$')"
    url_doc_ids = pages.select(
        "url", *to_aliased_columns(doc_id=f"try_cast({doc_id_expr} AS bigint)")
    ).dropna()
    labels = read_table(spark, data_dir, "labels")
    labels = labels.select(
        "doc_id", *to_aliased_columns(unwanted="toxic = 1 OR quality = 0")
    )
    rules = mine_block_rules(join_lookup(url_doc_ids, labels, ["doc_id"]))
    return classify_urls(pages, rules, LISTED_URL_RULES)


def train_corpus_domain_model(docs: DataFrame, labels: DataFrame) -> DomainModel:
    """Train a classifier for the domains in ``DOMAIN_WEIGHTS`` from the document labels."""
    domain_expr = (
        "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'low_quality' "
    )
    domain_expr += "WHEN toxic = 0 AND quality = 1 THEN 'clean' END"
    domain_labels = labels.select("doc_id", *to_aliased_columns(domain=domain_expr))
    return train_domain_model(docs, domain_labels, list(DOMAIN_WEIGHTS))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain memberships, sampling rate and number of sampled copies."""
    docs = read_table(spark, data_dir, "documents")
    model = train_corpus_domain_model(docs, read_table(spark, data_dir, "labels"))
    memberships = {
        f"p_{name}": f"memberships[{i}]" for i, name in enumerate(model.domains)
    }
    plan = plan_mixture(docs, model, DOMAIN_WEIGHTS)
    return plan.select(
        "doc_id", "tokens", *to_aliased_columns(**memberships), "rate", "copies"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the unencoded ones."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_table(spark, data_dir, "documents")
    scanned_df = docs.select("doc_id", find_secret_spans("text").alias("found"))
    scanned_df = scanned_df.select(
        "*", *to_aliased_columns(plain="filter(found, s -> s.encodings = '')")
    )
    counts = {
        f"n_{kind}": f"bigint(size(filter(plain, s -> s.kind = '{kind}')))"
        for kind in DETECTORS
    }
    summary_columns = to_aliased_columns(
        base_sha256=f"sha2({serialize_spans('plain')}, 256)",
        spans=serialize_spans("found"),
    )
    return scanned_df.select("doc_id", *to_aliased_columns(**counts), *summary_columns)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page; each row has a ``doc_id`` or ``page_id``.

    Pages use their declared language and host as extra signals. Documents use their source as host.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        *to_aliased_columns(
            text=urls.extract_visible_text("html"),
            declared=urls.extract_declared_language("html"),
            host=urls.extract_host("url"),
        ),
    )
    texts = docs.selectExpr("doc_id", "text", "source AS host")
    predictions = identify_languages(
        texts.unionByName(pages, allowMissingColumns=True),
        train_language_model(docs),
        key_columns=("doc_id", "page_id"),
        declared_column="declared",
        host_column="host",
    )
    return predictions.withColumn("keep", is_accepted())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, words_per_shingle=4, threshold=0.85)


def pseudonymize_documents(docs: DataFrame) -> DataFrame:
    """Pseudonymize PII in the documents using the secret key from the session config."""
    key = docs.sparkSession.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        _LOG.warning(
            "%s is not set, so anyone can undo these pseudonyms.", PSEUDONYM_KEY_SETTING
        )
    pseudonymized_df = docs.withColumn(
        "text", pseudonymize("text", key or _DEV_PSEUDONYM_KEY)
    )
    return pseudonymized_df.withColumn("n_chars", length("text").cast("bigint"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with PII replaced by format-preserving pseudonyms."""
    return pseudonymize_documents(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and return each record's metadata, read back by index."""
    archive_dir = output_dir or create_scratch_dir(spark, "warc")
    index = write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_records(index, archive_dir).withColumn(
        "size", length("payload").cast("bigint")
    )
    records = materialize(records.drop("payload", "target_uri"))
    responses = records.filter("record_type = 'response'").selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "size AS original_size"
    )
    responses = responses.join(
        records.select("refers_to_record").distinct(), "refers_to_record"
    )
    resolved_df = join_lookup(
        records, materialize(responses.distinct()), ["refers_to_record"], "left"
    )
    return resolved_df.selectExpr(
        "page_id",
        "coalesce(size, original_size) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
