"""Finding and sanitising personal data, with built-in functions only.

Patterns find the protected entities. Hiding those is not enough if the words around them give them
away, so the corpus is asked how much each term tells about each entity. A term t reveals an
entity c if PMI(c; t) reaches a set share of c's information content, -log p(c). See Sánchez and
Batet, "C-sanitized: a privacy model for document redaction and sanitization" (JASIST 2016).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfsync.functions.sql import case_by_key, let, literal, struct, when
from shelfsync.llm.corpus import materialize, apply_bloom_filter, select_texts
from shelfsync.operators.frames import project, summarize, union_all
from shelfsync.operators.lookup import join_lookup
from shelfsync.operators.ordering import PRECEDING_ROWS, CUMULATIVE_ROWS


@dataclass(frozen=True)
class _Detector:
    """A pattern, a cheap test of ``text`` that any match implies, and a test of the ``value``."""

    pattern: str
    possible: str = "true"
    valid: str = "true"


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERMS = (
    f"transform(split(reverse({_DIGITS}), ''),"
    " (digit, at) -> if(at % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit) div 5))"
)
_IS_OCTET = "coalesce(try_cast(part AS int) <= 255, false)"

# Possessive quantifiers and look-behinds change no match, but keep long runs linear and flat.
_BASE_DETECTORS = {
    "email": _Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
    ),
    "ip": _Detector(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "has_digit",
        f"forall(split(value, '[.]'), part -> {_IS_OCTET})",
    ),
    "card": _Detector(
        r"[0-9](?:[ -]?[0-9])++",
        "has_digit",
        f"length({_DIGITS}) BETWEEN 13 AND 19"
        f" AND aggregate({_LUHN_TERMS}, 0L, (total, term) -> total + term) % 10 = 0",
    ),
    "phone": _Detector(
        r"\+[0-9][ ().0-9-]+[0-9]", "has_digit", f"length({_DIGITS}) BETWEEN 9 AND 15"
    ),
}
BASE_KINDS = tuple(_BASE_DETECTORS)
KINDS = (*BASE_KINDS, "protected", "term")

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_TERM_CHARACTER}+"
# Summed over documents, this tells one set of them from another.
_ID_HASH = "CAST(xxhash64(doc_id) AS decimal(20))"
_POSITION_COLUMNS = ("start", "end", "byte_start", "byte_end")


@dataclass(frozen=True)
class RedactionPolicy:
    """What is protected, and when a term tells too much about it.

    ``protected`` names entities beside the patterns, such as people or diagnoses, in any case. A
    term occurs with an entity if it stands anywhere in the same document, outside the entities. It
    reveals the entity if that happens in ``min_documents`` or more and it carries the share
    ``max_disclosure`` of the entity's information. A rare word does so by chance, so one that other
    documents use too must occur with the entity in ``min_support`` documents. A revealing term is
    generalised to its first ``stem_length`` characters and ``*``, or removed if that still tells.
    """

    protected: Sequence[str] = ()
    min_documents: int = 2
    min_support: int = 5
    max_disclosure: float = 0.95
    stem_length: int = 3


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Hide e-mail and IP addresses, card and phone numbers, and the terms that reveal them.

    Returns a row per input row: ``doc_id``, the sanitised ``text`` and ``spans`` (``kind``,
    ``start``, ``end``: code points of the input, end excluded), ordered as in ``KINDS`` and then
    by start. An entity becomes its kind, as in ``<EMAIL>``. Kinds are matched independently;
    where they overlap all spans are listed and the first, then longest, names the replacement. A
    revealing term is treated wherever it stands outside an entity, also in other documents.

    A null text is empty and has no spans. Repeated rows get the same result, and count as so many
    documents in the statistics. A term exactly at the threshold reveals.
    """
    docs = select_texts(docs)
    mentions = materialize(find_entities(docs, policy))
    terms = materialize(find_revealing_terms(docs, mentions, policy))
    entities = project(
        mentions,
        "doc_id",
        "kind",
        *_POSITION_COLUMNS,
        replacement="'<' || upper(kind) || '>'",
    )
    return _replace_spans(docs, union_all([entities, _find_term_spans(docs, terms)]))


def find_entities(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """One row per mention: ``doc_id``, ``kind``, its place and the ``entity``.

    An entity is the hash of its value in one spelling, so intermediate tables do not hold it.
    """
    kinds = dict(_BASE_DETECTORS)
    if names := sorted(filter(None, policy.protected), key=len, reverse=True):
        spelled = "|".join(
            "".join(rf"\x{{{ord(c):x}}}" for c in name) for name in names
        )
        kinds["protected"] = _Detector(
            f"(?iu)(?<!{_TERM_CHARACTER})(?:{spelled})(?!{_TERM_CHARACTER})"
        )
    found = _find_matches(select_texts(docs), kinds)
    valid = found.filter(
        case_by_key("kind", {name: kind.valid for name, kind in kinds.items()})
    )
    entity = f"xxhash64(kind, if(kind IN ('card', 'phone'), {_DIGITS}, lower(value)))"
    return project(valid, "doc_id", "kind", *_POSITION_COLUMNS, "copies", entity=entity)


def find_revealing_terms(
    docs: DataFrame, mentions: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Each ``term`` that reveals an entity, its greatest ``disclosure`` and its ``replacement``.

    A term tells most about an entity that is in just those documents where it meets any. Terms are
    counted first, and one that would not reveal even such an entity is never paired.
    """
    docs = select_texts(docs)
    rest = _replace_spans(
        docs, project(mentions, "doc_id", "kind", *_POSITION_COLUMNS, replacement="' '")
    )
    stem = f"left(term, {policy.stem_length}) || '*'"
    total = docs.count()

    def with_stems(terms: str) -> str:
        return f"explode({let('own', terms, f'array_union(own, transform(own, term -> {stem}))')})"

    mentioned = materialize(_frequent_entities(mentions, policy.min_documents))
    beside = rest.join(mentioned, "doc_id", "left_semi")
    beside = materialize(
        project(beside, "doc_id", term=with_stems(_extract_terms("text")))
    )
    nearby = summarize(beside, "term", n_beside="count(*)", ids=f"sum({_ID_HASH})")
    nearby = materialize(nearby.filter(f"n_beside >= {policy.min_documents}"))
    uses = apply_bloom_filter(
        project(rest, term=with_stems(_extract_terms("text"))), nearby, "term"
    )
    counted = join_lookup(
        nearby, summarize(uses, "term", n_term="count(*)"), ["term"], "inner"
    )
    bounded = project(
        counted, "*", utmost=_disclosure_sql("n_beside", "n_beside", total, policy)
    )
    suspects = materialize(bounded.filter(f"utmost >= {policy.max_disclosure}D"))

    twins = mentioned.select("ids").distinct()
    settled = project(
        join_lookup(suspects, twins, ["ids"], "left_semi"), "term", disclosure="utmost"
    )
    others = join_lookup(suspects, twins, ["ids"], "left_anti")
    met = join_lookup(others, _meetings(others, beside, mentioned), ["ids"], "inner")
    share = _disclosure_sql("n_both", "n_entity", total, policy)
    telling = union_all([settled, summarize(met, "term", disclosure=f"max({share})")])
    telling = materialize(telling.filter(f"disclosure >= {policy.max_disclosure}D"))

    terms = project(telling.filter("NOT endswith(term, '*')"), "*", stem=stem)
    judged = join_lookup(
        terms, project(telling, stem="term", stem_tells="true"), ["stem"]
    )
    is_safe = f"stem_tells IS NULL AND length(term) > {policy.stem_length}"
    return project(judged, "term", "disclosure", replacement=f"if({is_safe}, stem, '')")


def _disclosure_sql(
    n_both: str, n_entity: str, total: int, policy: RedactionPolicy
) -> str:
    """The share of an entity's information in a term of ``n_term`` documents; null if unsupported.

    An entity that every document mentions has no information to give away.
    """
    mutual = f"ln({total}D * {n_both} / (double({n_entity}) * n_term))"
    is_alone_or_often = f"{n_both} = n_term OR {n_both} >= {policy.min_support}"
    is_supported = f"{n_both} >= {policy.min_documents} AND ({is_alone_or_often})"
    return when(is_supported, f"try_divide({mutual}, ln({total}D / {n_entity}))")


def _frequent_entities(mentions: DataFrame, min_documents: int) -> DataFrame:
    """Each ``doc_id`` of the entities that enough documents mention, and their number ``n_entity``.

    Entities of the very same documents, ``ids``, are revealed by the same terms, so one stands for
    them all. The copies of a directory then do not pair each of its addresses with each term.
    """
    per_document = summarize(mentions, "entity", "doc_id", n="max(copies)")
    rows = project(per_document, "entity", "doc_id", copy="explode(sequence(1, n))")
    counted = summarize(rows, "entity", n_entity="count(*)", ids=f"sum({_ID_HASH})")
    recurring = counted.filter(f"n_entity >= {min_documents}")
    chosen = summarize(recurring, "ids", "n_entity", entity="min(entity)")
    return join_lookup(per_document.drop("n"), chosen, ["entity"], "inner")


def _meetings(terms: DataFrame, beside: DataFrame, mentioned: DataFrame) -> DataFrame:
    """For the terms' sets of documents, ``ids``: the rarest entity that is in ``n_both`` of them.

    One term stands for all of the same set.
    """
    standing_in = summarize(terms, "ids", term="min(term)")
    pairs = beside.join(standing_in, "term").join(mentioned.drop("ids"), "doc_id")
    together = summarize(pairs, "ids", "entity", "n_entity", n_both="count(*)")
    return summarize(together, "ids", "n_both", n_entity="min(n_entity)")


def _extract_terms(text: str) -> str:
    return f"transform(regexp_extract_all({text}, {literal(_TERM)}, 0), word -> lower(word))"


def _find_matches(docs: DataFrame, kinds: Mapping[str, _Detector]) -> DataFrame:
    """Every match of every kind, with its ``value`` and its place in code points and in bytes.

    Splitting by a pattern gives the gaps between its matches, and running sums of both lengths
    give the places.
    """
    lists = []
    for name, kind in kinds.items():
        pattern = literal(kind.pattern)
        match = struct(
            kind=literal(name),
            at="at",
            value="value",
            chars="length(gaps[at]) + length(value)",
            bytes="octet_length(gaps[at]) + octet_length(value)",
        )
        each = (
            f"transform(regexp_extract_all(text, {pattern}, 0), (value, at) -> {match})"
        )
        matches = let("gaps", f"split(text, {pattern})", each)
        lists.append(f"if({kind.possible}, {matches}, array())")
    found = let("has_digit", "text RLIKE '[0-9]'", f"concat({', '.join(lists)})")
    return _locate_matches(docs, found)


def _locate_matches(docs: DataFrame, found: str) -> DataFrame:
    """Place an array of matches, each with the ``chars`` and ``bytes`` from the last to its end."""
    rows = docs.selectExpr("doc_id", f"inline({found})").repartition("doc_id")
    so_far = f"OVER (PARTITION BY doc_id, kind ORDER BY at {CUMULATIVE_ROWS})"
    ended = project(
        summarize(rows, *rows.columns, copies="count(*)"),
        "*",
        end=f"sum(chars) {so_far}",
        byte_end=f"sum(bytes) {so_far}",
    )
    return project(
        ended,
        "*",
        start="`end` - length(value)",
        byte_start="byte_end - octet_length(value)",
    )


def _find_term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the revealing terms stand. Only their own uses become rows that are shuffled."""
    uses = docs.selectExpr(
        "doc_id", f"posexplode({_extract_terms('text')}) AS (at, term)"
    )
    in_order = "sort_array(collect_set(struct(at, replacement)))"
    hits = apply_bloom_filter(uses, terms, "term").join(terms, "term")
    affected = materialize(summarize(hits, "doc_id", hits=in_order))

    last = "coalesce(get(hits, no - 1).at, -1)"
    parts = (
        f"slice({name}, {last} + 2, hit.at - {last})" for name in ("gaps", "words")
    )
    match = struct(
        kind="'term'",
        at="hit.at",
        value="words[hit.at]",
        chars="length(passed)",
        bytes="octet_length(passed)",
        replacement="hit.replacement",
    )
    measured = let("passed", f"concat_ws('', {', '.join(parts)})", match)
    found = f"transform(hits, (hit, no) -> {measured})"
    pattern = literal(_TERM)
    found = let("gaps", f"split(text, {pattern})", found)
    found = let("words", f"regexp_extract_all(text, {pattern}, 0)", found)
    holders = apply_bloom_filter(docs, affected, "doc_id").join(affected, "doc_id")
    return _locate_matches(holders, found).select(
        "doc_id", "kind", *_POSITION_COLUMNS, "replacement"
    )


def _replace_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Each row's ``text`` with every span exchanged for its ``replacement``, and its ``spans``."""
    edits = materialize(_build_edits(spans))
    gap = "substring(data, edit.after + 1, greatest(edit.byte_start - edit.after, 0))"
    edited = (
        f"array_join(transform(edits, edit -> string({gap}) || edit.replacement), '')"
    )
    rebuilt = let(
        "data", "binary(text)", f"{edited} || string(substring(data, edited_to + 1))"
    )
    return project(
        docs.join(edits, "doc_id", "left"),
        "doc_id",
        text=f"if(edits IS NULL, text, {rebuilt})",
        spans="coalesce(spans, array())",
    )


def _build_edits(spans: DataFrame) -> DataFrame:
    """Per document, its ``spans`` and the ``edits`` that rebuild its text up to ``edited_to``."""
    in_order = "PARTITION BY doc_id ORDER BY start, kind = 'term', `end` DESC, kind"
    reached = project(
        spans,
        "*",
        after=f"coalesce(max(byte_end) OVER ({in_order} {PRECEDING_ROWS}), 0)",
    )
    rank = f"array_position(array({', '.join(map(literal, KINDS))}), kind)"
    listed = f"sort_array(collect_list(struct({rank} AS rank, start, `end`, kind)))"
    span = struct(kind="span.kind", start="span.start", end="span.`end`")
    edit = struct(
        "byte_start", "after", replacement="if(byte_start < after, '', replacement)"
    )
    return summarize(
        reached.filter("kind != 'term' OR byte_end > after"),
        "doc_id",
        spans=f"transform({listed}, span -> {span})",
        edits=f"sort_array(collect_list({edit}))",
        edited_to="max(byte_end)",
    )
