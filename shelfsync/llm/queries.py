"""Jobs that apply each operator, with its production settings, to the tables in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.functions.sql import is_in
from shelfsync.llm.byte_bpe import decode_documents, encode_documents
from shelfsync.llm.corpus import select_with_doc_id, read_corpus
from shelfsync.llm.decontamination import flag_contaminated
from shelfsync.llm.html_text import (
    example_labels,
    extract_main_text,
    fit_block_tree,
    label_by_markup,
)
from shelfsync.llm.language import detect_language, fit_language_models
from shelfsync.llm.line_dedup import remove_repeated_lines
from shelfsync.llm.lm_scoring import score_documents
from shelfsync.llm.packing import pack_documents
from shelfsync.llm.personal_data import BASE_KINDS, sanitise
from shelfsync.llm.simhash import near_duplicate_groups
from shelfsync.llm.substring_dedup import remove_repeated_passages
from shelfsync.operators.frames import project

# DuckDB reference query for ``deduplicated_lines``.
DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), filled AS (
    SELECT doc_id, line_no, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines WHERE content <> ''
), windows AS (
    SELECT doc_id, line_no, lead(line_no, 2) OVER w AS last_no,
           [content, lead(content) OVER w, lead(content, 2) OVER w] AS contents
    FROM filled WINDOW w AS (PARTITION BY doc_id ORDER BY line_no)
), later AS (
    SELECT * FROM windows WHERE last_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, line_no) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(line_no, last_no + 1)) AS line_no, true AS gone FROM later
), judged AS (
    SELECT *, lag(gone) OVER (PARTITION BY doc_id ORDER BY line_no) AS previous_gone
    FROM lines LEFT JOIN covered USING (doc_id, line_no)
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL),
                left(any_value(text), 0)) AS text,
       count(line) AS n_lines,
       count(gone) AS n_removed,
       count(gone) FILTER (previous_gone IS NULL) AS n_spans
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, dropping menus, adverts, comments and markup."""
    pages = read_corpus(spark, data_dir, "pages")
    labelled = example_labels(spark).unionByName(label_by_markup(pages))
    return extract_main_text(pages, fit_block_tree(labelled))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts and the spans of its PII and of terms that reveal it."""

    def format_spans(spans: str) -> str:
        span_expr = "concat_ws(':', span.kind, span.start, span.`end`)"
        return f"array_join(transform({spans}, span -> {span_expr}), ',')"

    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
        for kind in BASE_KINDS
    }
    base_spans = format_spans(
        f"filter(spans, span -> {is_in('span.kind', BASE_KINDS)})"
    )
    sanitised = sanitise(read_corpus(spark, data_dir))
    span_columns = {
        "base_sha256": f"sha2({base_spans}, 256)",
        "spans": format_spans("spans"),
    }
    return project(sanitised, "doc_id", **counts, **span_columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language with models trained on two thirds of the corpus."""
    docs = select_with_doc_id(
        read_corpus(spark, data_dir),
        "text",
        "lang",
        f"{_fold_predicate(3, 1)} AS held_out",
    )
    prediction = detect_language(
        "text", fit_language_models(docs.filter("NOT held_out"))
    )
    return docs.withColumn("verdict", prediction).select(
        "doc_id", "held_out", "verdict.*"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents on 4-word shingles and group them at a Hamming distance of up to 4."""
    groups = near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under models trained on six sevenths of the corpus."""
    return score_documents(read_corpus(spark, data_dir), held_out=_fold_predicate(7, 2))


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into padded batches."""
    return pack_documents(read_corpus(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows that already occur earlier in the corpus."""
    cleaned = remove_repeated_lines(read_corpus(spark, data_dir))
    return cleaned.withColumn("n_spans", F.size("removed").cast("bigint")).drop(
        "removed"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal stats for passages of 50+ bytes found in an earlier document."""
    return project(
        remove_repeated_passages(read_corpus(spark, data_dir), min_bytes=50),
        "doc_id",
        "n_bytes",
        n_removed="aggregate(removed, 0L, (n, run) -> n + run.`end` - run.start)",
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items, and report which ones."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus(spark, data_dir), benchmark)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    token_stats = (
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
    )
    decoded = decode_documents(
        encode_documents(read_corpus(spark, data_dir)), carry=token_stats
    )
    return project(decoded, "* EXCEPT (decoded)", decoded_sha256="sha2(decoded, 256)")


def _fold_predicate(num_folds: int, fold: int) -> str:
    return f"crc32(binary(string(doc_id))) % {num_folds} = {fold}"
