"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

import logging
import math
import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.llm.block_classifier import BlockTrainer
from tonewatch.llm.chat import format_chats
from tonewatch.llm.exact_dedup import ExactDedup
from tonewatch.llm.filter_audit import FilterAudit, flag_duplicates
from tonewatch.llm.html_extraction import BlockModel, extract_main_text
from tonewatch.llm.mixing import Mixer, cycling_weights
from tonewatch.llm.packing import Packer, assemble_sequences
from tonewatch.llm.periodic_runs import PeriodicRuns
from tonewatch.llm.pseudonyms import pseudonymize
from tonewatch.llm.quality_classifier import QualityModel, QualityTrainer
from tonewatch.llm.quality_rules import QualityRules
from tonewatch.llm.secret_scan import NOVEL, PATTERNS, SecretScanner, common_identifiers
from tonewatch.llm.simhash import SimHashDedup
from tonewatch.llm.tokenizing import tokenize_into_pieces
from tonewatch.llm.url_filter import Rule, Vocabulary, classify_urls
from tonewatch.llm.words import lower_ascii, split_words, text_or_empty
from tonewatch.sources.folders import exists

log = logging.getLogger(__name__)

EXACT_DEDUP = ExactDedup(normalize=lower_ascii, keep="largest")
NEAR_DEDUP = SimHashDedup(shingle_words=4, max_distance=4)
MIXER = Mixer(cycling_weights([3, 1, 2]), share=1.5, max_epochs=2)
PACKER = Packer(capacity=2048)
MIX_PACKER = replace(PACKER, copies_apart=math.ceil(MIXER.max_epochs))
PERIODIC_RUNS = PeriodicRuns(min_repeats=4, min_words=6)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
SECRET_CONF_KEY = "spark.tonewatch.pseudonyms.secret"
DEMO_KEY = "published-key-for-trial-runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a block classifier trained on the pages with explicit article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, model=BlockModel(BlockTrainer().fit(pages)))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, using the ``url_terms`` vocabulary if present and the default otherwise."""
    has_terms = exists(spark, f"{data_dir}/url_terms.parquet")
    vocabulary = (
        Vocabulary.from_table(read_table(spark, data_dir, "url_terms"))
        if has_terms
        else Vocabulary()
    )
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        URL_RULES,
        vocabulary,
    ).drop("url")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the surviving document of its exact-duplicate group, ignoring ASCII case."""
    result_df = EXACT_DEDUP.find(
        read_table(spark, data_dir, "documents"),
        text_sha256=lambda text: F.sha2(text, 256),
    )
    return result_df.drop("text_hash")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    result_df = NEAR_DEDUP.find(read_table(spark, data_dir, "documents"))
    return result_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    ).drop("text_hash")


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and check for outliers within its language and source."""
    return (
        QualityRules()
        .judge(read_table(spark, data_dir, "documents"))
        .drop("n_lines", "n_capitals")
    )


def is_held_out() -> Column:
    """Return a predicate selecting the 20% holdout set used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return QualityTrainer().fit(docs, labels.filter(~is_held_out()), "quality")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the labels outside the holdout set, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_quality_model(docs, data_dir).score()
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in each document, using the secret set under ``SECRET_CONF_KEY`` in the session config."""
    secret_key = spark.conf.get(SECRET_CONF_KEY, None)
    if not secret_key:
        log.warning(
            "%s is not set; anyone can undo pseudonyms made with the trial key",
            SECRET_CONF_KEY,
        )
    return pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        secret_key or DEMO_KEY,
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the pattern matches.

    A pattern's span covers its whole match, so an assignment runs from its name to the end of its value.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pattern_spans = F.filter("secrets", lambda span: span.kind != NOVEL)
    return (
        SecretScanner()
        .scan(docs, common_identifiers(docs), whole_matches=True)
        .select(
            "doc_id",
            *(count_secrets(pattern.kind) for pattern in PATTERNS),
            F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
            format_spans(F.col("secrets")).alias("spans"),
        )
    )


def redact_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each detected secret, and its other occurrences in the same document, with a placeholder."""
    docs = read_table(spark, data_dir, "documents")
    return SecretScanner().redact(docs, common_identifiers(docs), with_copies=True)


def collapse_periodic_runs(
    spark: SparkSession,
    data_dir: str,
    min_repeats: int = PERIODIC_RUNS.min_repeats,
    min_words: int = PERIODIC_RUNS.min_words,
    unspaced_scripts: bool = False,
) -> DataFrame:
    """Collapse each run of repeating words to a single period, and report the runs found in each document."""
    periodic_runs = PeriodicRuns(
        min_repeats, min_words, unspaced_scripts=unspaced_scripts
    )
    return periodic_runs.collapse(read_table(spark, data_dir, "documents"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and labelled documents removed per language by five filters, in every filter order.

    A document fails A if it has under 100 words, B if under 80% of them are distinct, C if over 10% of its characters
    are uppercase, D if it contains any of ``#$%&*|``, and E if a document with a smaller id has the same text.
    """
    audit, flagged_df = _build_filter_audit(spark, data_dir)
    return audit.run(flagged_df, F.col("lang"))


def audit_filter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairwise overlap of the audited filters for each language."""
    audit, flagged_df = _build_filter_audit(spark, data_dir)
    return audit.interactions(flagged_df, F.col("lang"))


def order_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order of the audited filters that needs the fewest document evaluations for each language."""
    audit, flagged_df = _build_filter_audit(spark, data_dir)
    return audit.cheapest_order(flagged_df, F.col("lang"))


def _build_filter_audit(
    spark: SparkSession, data_dir: str
) -> tuple[FilterAudit, DataFrame]:
    """Build the audit for filters A to E and its input DataFrame."""
    text = text_or_empty("text")
    n_words = F.size("words").cast("bigint")
    failure_conditions = {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct("words")).cast("bigint") < 80 * n_words,
        "C": 10 * F.regexp_count(text, F.lit("[A-Z]")).cast("bigint") > F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    docs = read_table(spark, data_dir, "documents").withColumn(
        "words", split_words(text)
    )
    flagged_df = flag_duplicates(
        docs,
        "doc_id",
        "lang",
        *(condition.alias(name) for name, condition in failure_conditions.items()),
    )
    losses = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    labels_by_doc = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labelled_df = flagged_df.join(
        labels_by_doc.agg(
            *(F.max(condition).alias(name) for name, condition in losses.items())
        ),
        "doc_id",
        "left",
    )
    filters = {name: F.col(name) for name in failure_conditions} | {
        "E": F.col("is_later_copy")
    }
    return (
        FilterAudit(filters, {name: F.col(name) for name in losses}, separator=""),
        labelled_df,
    )


def allot_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return MIXER.allot(read_table(spark, data_dir, "documents"))


def format_chat_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations in ``chat_events`` as training text, with the spans that count towards the loss."""
    return format_chats(read_table(spark, data_dir, "chat_events"))


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(docs, tokenizer_path, PACKER.capacity, END_OF_DOCUMENT)


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None, packer: Packer = PACKER
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return packer.pack(
        _tokenize_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the sequence packing layout for all documents."""
    return build_packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_token_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packed training sequences as token ids."""
    return assemble_sequences(
        PACKER.pack(
            _tokenize_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
        )
    )


JOBS = (
    extract_page_texts,
    judge_page_urls,
    find_exact_duplicates,
    find_near_duplicates,
    apply_quality_rules,
    score_quality,
    pseudonymize_documents,
    scan_secrets,
    redact_secrets,
    collapse_periodic_runs,
    audit_filters,
    audit_filter_pairs,
    order_filters,
    allot_source_mix,
    format_chat_log,
    pack_documents,
    build_token_sequences,
)
