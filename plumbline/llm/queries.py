"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.sql import is_in, literal, recode, struct
from plumbline.llm import bpe, toxicity
from plumbline.llm.batches import limit_arrow_batch_size
from plumbline.llm.capture_index import build_capture_index
from plumbline.llm.chat import format_chats, decode_chats
from plumbline.llm.chat_digests import digest_chats
from plumbline.llm.decontamination import mark_contaminated
from plumbline.llm.quality import evaluate_quality, plan_cascade
from plumbline.llm.secret_scan import BASE_RULES, RULES, scan_secrets
from plumbline.llm.simhash import near_duplicate_groups
from plumbline.llm.token_counts import WordPieceAutomaton, count_tokens
from plumbline.llm.token_files import read_token_files, write_token_files
from plumbline.llm.tokenizer import TextEncoder, tokenizer_file
from plumbline.llm.warc import read_warc, write_warc
from plumbline.operators.frames import ensure_parallelism
from plumbline.queries.inputs import RUN, table
from plumbline.session import new_shared_path

END_OF_DOCUMENT = 2
LEDGER_CONF = "spark.plumbline.secretLedger"

HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
"""Predicate for the 20% holdout set, whose labels must not be used for training."""


def byte_encoder() -> TextEncoder:
    """Load the byte-level BPE tokenizer with a vocabulary of 50,257 tokens."""
    return TextEncoder.from_file(tokenizer_file("byte_bpe_50k.json"))


def byte_ranks() -> bpe.Ranks:
    """Load the ``byte_encoder`` vocabulary as BPE merge ranks."""
    return bpe.Ranks.from_file(tokenizer_file("byte_bpe_50k.tiktoken"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus, partitioned to use all cores, and limit the Arrow batch size."""
    limit_arrow_batch_size(spark)
    return ensure_parallelism(table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labeled documents outside the holdout set."""
    train_labels = table(spark, data_dir, "labels").filter(f"NOT ({HELD_OUT})")
    return toxicity.train(table(spark, data_dir, "documents"), train_labels)


def secret_ledger(spark: SparkSession) -> str:
    """Return the ledger path from ``spark.plumbline.secretLedger``, or a new path if unset."""
    return spark.conf.get(LEDGER_CONF, None) or new_shared_path(spark, "secret-ledger")


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write packed token files and read back each document's offset, token count and checksum."""
    limit_arrow_batch_size(spark)
    output_dir = new_shared_path(spark, "token-files")
    write_token_files(
        table(spark, data_dir, "documents"), output_dir, byte_encoder(), END_OF_DOCUMENT
    )
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark passage, and its longest overlap."""
    return mark_contaminated(
        documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    cascade = plan_cascade(table(spark, data_dir, "documents"))
    quality_df = evaluate_quality(documents(spark, data_dir), cascade)
    return quality_df.drop("n_lines", "dup_line_chars", "rejected_by")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, word pieces and unknown words with a 32,000-token vocabulary."""
    automaton = WordPieceAutomaton.from_sentencepiece(
        tokenizer_file("piece_bpe_32k.model")
    )
    return count_tokens(documents(spark, data_dir), automaton)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum ID in its near-duplicate group."""
    return near_duplicate_groups(documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    return bpe.round_trip(documents(spark, data_dir), byte_ranks()).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files and read back each record with its capture index position."""
    output_dir = new_shared_path(spark, "archives")
    write_warc(
        table(spark, data_dir, "pages"),
        output_dir,
        captured_at=F.expr(literal(RUN.clock)),
    )
    return build_capture_index(read_warc(spark, output_dir, payloads=False)).selectExpr(
        "capture.page_id",
        "capture.payload_bytes",
        "capture.payload_digest",
        "capture.record_type",
        "capture.refers_to",
        "url_key",
        "capture_no",
        "position",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scores = toxicity.score_toxicity(
        documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scores.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}) AS predicted",
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Return each conversation's sizes and digests after decoding its training sequence."""
    encoder = byte_encoder()
    return digest_chats(decode_chats(format_chats(turns, encoder), encoder))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts and a digest for base rules, spans for all rules.

    A base rule's span covers the full match, so an assignment's span starts at the variable name.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]
    rank_by_kind = {rule.kind: rank for rank, rule in enumerate(RULES)}

    def filter_by_kind(*kinds: str) -> str:
        return f"filter(findings, found -> {is_in('found.kind', kinds)})"

    def format_spans(findings: str) -> str:
        start = f"if({is_in('found.kind', base_kinds)}, found.match_start, found.start)"
        span = f"concat_ws(':', found.kind, {start}, found.`end`)"
        sort_struct = struct(
            start=start, rank=recode("found.kind", rank_by_kind), span=span
        )
        return f"array_join(sort_array(transform({findings}, found -> {sort_struct})).span, ',')"

    return scan_secrets(
        table(spark, data_dir, "documents"), secret_ledger(spark)
    ).selectExpr(
        "doc_id",
        *(f"bigint(size({filter_by_kind(kind)})) AS n_{kind}" for kind in base_kinds),
        f"sha2({format_spans(filter_by_kind(*base_kinds))}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
    )
