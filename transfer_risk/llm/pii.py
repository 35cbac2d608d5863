"""Masking personal data, and the words that would give away what was masked. Uses SQL functions only.

Each address or number found is a protected entity. Following Sánchez and Batet ("C-sanitized", 2016), a
term discloses the share PMI(entity; term) / IC(entity) of the entity's information, both estimated from
the corpus. A term that discloses too much is generalised to its stem, or removed if the stem does so too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, make_valid_utf8

from transfer_risk.functions.values import double, aliased_columns, text
from transfer_risk.llm.corpus import (
    ROW_KEY,
    join_by_row_key,
    document_key,
    apply_text_edits,
    with_columns,
)
from transfer_risk.operators.joins import lookup_join, union_by_name
from transfer_risk.operators.sizes import is_small
from transfer_risk.sources.scratch import materialize, stored_result


class EntityType(NamedTuple):
    """A kind of protected entity: a Java pattern, and SQL about each ``value`` that it matches.

    Matches that are not ``valid`` are dropped. Values with one ``canonical`` form are one entity.
    ``possible`` is a cheap condition on ``text`` without which the pattern cannot match.
    """

    name: str
    pattern: str
    valid: str = "true"
    canonical: str = "lower(value)"
    possible: str = "true"


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERMS = f"transform(split(reverse({_DIGITS}), ''), (digit, i) -> (ascii(digit) - ascii('0')) * (1 + i % 2))"
_PASSES_LUHN = f"aggregate({_LUHN_TERMS}, 0, (total, term) -> total + IF(term > 9, term - 9, term)) % 10 = 0"

# Possessive repeats and look-behinds change no match. They keep long runs from taking quadratic time or all the stack.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        possible="contains(text, '@')",
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        valid="forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
        possible="text RLIKE '[0-9]'",
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        valid=f"IF(length({_DIGITS}) BETWEEN 16 AND 19, {_PASSES_LUHN}, false)",
        canonical=_DIGITS,
        possible="text RLIKE '[0-9]'",
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        valid=f"length({_DIGITS}) BETWEEN 8 AND 15",
        canonical=_DIGITS,
        possible="contains(text, '+')",
    ),
)

_TERM = EntityType("term", r"[\p{L}\p{M}\p{N}]+")

# Terms meet mentions in blocks of so many code points, so a long text full of both pairs only neighbours.
_BLOCK_SIZE = 256


@dataclass(frozen=True)
class DisclosurePolicy:
    """A term may disclose up to ``max_disclosure`` of an entity; 1 would mean that it identifies the entity.

    Terms and entities are counted by whole documents, alone and together. If the two share only one document,
    which may be chance, it counts as ``single_use_weight`` of one. The term then has to be rarer, or the corpus
    larger, for it to disclose the entity. A stem is a term's first ``stem_length`` characters and a star.
    """

    max_disclosure: float = 0.8
    single_use_weight: float = 0.5
    stem_length: int = 3

    def stem(self, term: str) -> str:
        return f"left({term}, {self.stem_length}) || '*'"

    def exceeded(self, shared: str, total: int) -> str:
        """SQL for whether a form in ``form_documents`` of ``total`` discloses an entity in ``entity_documents``."""
        information = f"ln({total} / entity_documents)"
        together = f"IF({shared} = 1, {double(self.single_use_weight)}, {shared})"
        return f"ln({together} / form_documents) + {information} > {double(self.max_disclosure)} * {information}"


def sanitise(
    docs: DataFrame,
    kinds: Sequence[EntityType] = ENTITY_TYPES,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Add to ``docs`` (``doc_id``, ``text``) the ``spans`` to hide and the ``sanitised_text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. They are ordered by kind,
    with ``generalised`` and ``removed`` terms after the given ``kinds``, and then by start. Matches are
    leftmost and do not overlap within a kind. A mention becomes its kind in brackets, and overlapping spans
    share one mask. A term is hidden throughout each document that mentions an entity it discloses, so a
    document without personal data never changes.

    A null or empty text has no spans and stays as it is. Texts of any length are read whole. Every row
    counts in the probabilities, repeated ones too, and they get the same result. An entity that is in all
    documents has nothing to disclose. An empty table gives an empty one, and input columns with the names
    of the two new ones are replaced.
    """
    texts = docs.select(document_key(), make_valid_utf8("text").alias("text"))
    found = join_by_row_key(
        docs, document_key(), _find_redaction_spans(texts, kinds, policy)
    )
    return found.withColumns(
        {
            "spans": expr("coalesce(spans.listed, array())"),
            "sanitised_text": apply_text_edits(col("text"), col("spans.edits")),
        }
    )


@stored_result
def _find_redaction_spans(
    texts: DataFrame, kinds: Sequence[EntityType], policy: DisclosurePolicy
) -> DataFrame:
    suspects = texts.filter(
        " OR ".join(dict.fromkeys(f"({kind.possible})" for kind in kinds))
    )
    valid, canonical = (
        f"CASE rank {' '.join(f'WHEN {rank} THEN {getattr(kind, rule)}' for rank, kind in enumerate(kinds))} END"
        for rule in ("valid", "canonical")
    )
    mentions = materialize(
        with_columns(
            _find_mentions(suspects, kinds).filter(valid),
            entity=f"kind || ':' || {canonical}",
            replacement="'[' || upper(kind) || ']'",
        )
    )
    in_text = (
        f"(PARTITION BY {ROW_KEY} ORDER BY first_byte, rank ROWS UNBOUNDED PRECEDING)"
    )
    spans = with_columns(
        union_by_name(
            [
                mentions,
                _find_disclosing_spans(texts, suspects, mentions, len(kinds), policy),
            ]
        ),
        end_byte=f"max(end_byte) OVER {in_text}",
    )
    by_kind = (
        "sort_array(collect_list(struct(rank, struct(kind, start, end) AS span))).span"
    )
    by_place = (
        "sort_array(collect_list(struct(first_byte, rank, end_byte, replacement)))"
    )
    return spans.groupBy(ROW_KEY).agg(
        *aliased_columns(spans=f"struct({by_kind} AS listed, {by_place} AS edits)")
    )


def _find_disclosing_spans(
    texts: DataFrame,
    suspects: DataFrame,
    mentions: DataFrame,
    first_rank: int,
    policy: DisclosurePolicy,
) -> DataFrame:
    """The spans of terms that disclose an entity which their document mentions."""
    holders = materialize(
        _filter_texts_with_spans(mentions, suspects).dropDuplicates([ROW_KEY])
    )
    forbidden = materialize(
        _find_disclosing_forms(
            materialize(_get_document_entities(mentions)), holders, texts, policy
        )
    )

    exposed = _filter_texts_with_spans(forbidden, holders)
    hidden = _extract_terms(exposed, [ROW_KEY]).join(
        forbidden.selectExpr(ROW_KEY, "form AS term"), [ROW_KEY, "term"], "left_semi"
    )
    hidden = with_columns(
        _exclude_terms_in_mentions(hidden, mentions), stem=policy.stem("term")
    )
    return with_columns(
        hidden.join(
            forbidden.toDF(ROW_KEY, "stem", "stem_discloses"), [ROW_KEY, "stem"], "left"
        ),
        kind="IF(stem_discloses, 'removed', 'generalised')",
        rank=f"{first_rank} + IF(stem_discloses, 1, 0)",
        replacement="IF(stem_discloses, '[REMOVED]', stem)",
    )


def _filter_texts_with_spans(spans: DataFrame, texts: DataFrame) -> DataFrame:
    return lookup_join(
        texts, spans.select(ROW_KEY).distinct(), [ROW_KEY], [ROW_KEY], "left_semi"
    )


def _get_document_entities(mentions: DataFrame) -> DataFrame:
    """Each document's entities, with the number of ``entity_documents``.

    Entities in exactly the same texts are disclosed by the same terms, so they go by one name, a hash of those
    texts. A long list of addresses and names then does not pair each address with each name.
    """
    uses = mentions.select(ROW_KEY, "copies", "entity").distinct()
    totals = (
        uses.groupBy("entity", f"{ROW_KEY}.content")
        .agg(*aliased_columns(copies="sum(copies)"))
        .groupBy("entity")
        .agg(*aliased_columns(entity_documents="sum(copies)", texts="bit_xor(content)"))
    )
    counted = lookup_join(
        uses, totals, ["entity"], [ROW_KEY], "inner", sample_from=mentions
    )
    return counted.selectExpr(
        ROW_KEY, "copies", "texts AS entity", "entity_documents"
    ).distinct()


def _extract_term_forms(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Each distinct term and stem of each text, found within its row."""
    terms = f"array_distinct(regexp_extract_all(text, {text(_TERM.pattern)}, 0))"
    stems = f"regexp_replace(terms, '([^ ]{{1,{policy.stem_length}}})[^ ]*', '$1*')"
    listed = texts.selectExpr(ROW_KEY, f"lower(array_join({terms}, ' ')) AS terms")
    return listed.selectExpr(
        ROW_KEY, f"explode(array_distinct(split(terms || ' ' || {stems}, ' '))) AS form"
    )


def _count_form_documents(
    holders: DataFrame, texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """The number of ``form_documents`` in the whole corpus, for at least the terms and stems of ``holders``."""
    uses = _extract_term_forms(texts, policy)
    if is_small(holders):
        uses = uses.join(
            broadcast(_extract_term_forms(holders, policy).select("form").distinct()),
            "form",
            "left_semi",
        )
    return uses.groupBy("form").agg(*aliased_columns(form_documents="count(*)"))


def _find_disclosing_forms(
    entities: DataFrame, holders: DataFrame, texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Per document, each term or stem that discloses one of its entities.

    A pair is left uncounted only if the form is too common to disclose the entity however many documents they share.
    """
    total = texts.count()
    forms = materialize(_extract_term_forms(holders, policy))
    counted = lookup_join(
        forms,
        materialize(_count_form_documents(holders, texts, policy)),
        ["form"],
        [ROW_KEY],
        "inner",
    )
    possible = policy.exceeded("least(entity_documents, form_documents)", total)
    pairs = materialize(counted.join(entities, ROW_KEY).filter(possible))
    disclosing = (
        pairs.groupBy("entity", "form", "entity_documents", "form_documents")
        .agg(*aliased_columns(shared="sum(copies)"))
        .filter(policy.exceeded("shared", total))
        .select("entity", "form")
    )
    found = lookup_join(pairs, disclosing, ["entity", "form"], [ROW_KEY], "left_semi")
    return found.selectExpr(ROW_KEY, "form", "true AS forbidden").distinct()


def _exclude_terms_in_mentions(terms: DataFrame, mentions: DataFrame) -> DataFrame:
    """The terms that do not start inside a mention."""
    blocks = (
        f"explode(sequence(start DIV {_BLOCK_SIZE}, end DIV {_BLOCK_SIZE})) AS block"
    )
    covered = mentions.selectExpr(
        f"{ROW_KEY} AS document", "start AS low", "end AS high", blocks
    )
    inside = f"{ROW_KEY} = document AND start DIV {_BLOCK_SIZE} = block AND start >= low AND start < high"
    return terms.join(covered, expr(inside), "left_anti")


def _find_mentions(texts: DataFrame, kinds: Sequence[EntityType]) -> DataFrame:
    """Each match with its offsets and the number of ``copies`` of its row. Only the matches are shuffled."""
    matches = texts.selectExpr(
        ROW_KEY,
        f"posexplode(concat({', '.join(_matches_sql(*entry) for entry in enumerate(kinds))}))",
    )
    return _with_offsets(
        matches.groupBy(ROW_KEY, "pos", "col").agg(*aliased_columns(copies="count(*)")),
        [ROW_KEY, "rank"],
    )


def _extract_terms(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Each ``term`` with its offsets, for one text per ``keys``. Texts are shuffled, being smaller than their terms."""
    matches = (
        texts.repartition(*keys)
        .selectExpr("*", f"posexplode({_matches_sql(0, _TERM)})")
        .drop("text")
    )
    return with_columns(_with_offsets(matches, keys), term="lower(value)")


def _matches_sql(rank: int, kind: EntityType) -> str:
    """SQL for the matches in ``text``, each with its length together with that of the gap before it.

    Invalid matches are needed to place the valid ones, so they are listed too if the text has any valid one.
    """
    pattern = text(kind.pattern)
    lengths = "length(gap) + length(found) AS chars, octet_length(gap) + octet_length(found) AS bytes"
    described = f"(found, gap) -> struct({rank} AS rank, {text(kind.name)} AS kind, found AS value, {lengths})"
    values = f"regexp_extract_all(text, {pattern}, 0)"
    any_valid = f"({kind.possible}) AND exists({values}, value -> {kind.valid})"
    return f"IF({any_valid}, zip_with({values}, split(text, {pattern}), {described}), array())"


def _with_offsets(matches: DataFrame, keys: list[str]) -> DataFrame:
    """Place exploded ``_matches`` in code points and bytes. SQL gives no offsets, so these are running sums."""
    so_far = f"(PARTITION BY {', '.join(keys)} ORDER BY pos ROWS UNBOUNDED PRECEDING)"
    ended = (
        matches.filter("col.value IS NOT NULL")
        .select("*", "col.*")
        .selectExpr(
            "*",
            f"int(sum(chars) OVER {so_far}) AS end",
            f"int(sum(bytes) OVER {so_far}) AS end_byte",
        )
        .drop("pos", "col", "chars", "bytes")
    )
    return with_columns(
        ended, start="end - length(value)", first_byte="end_byte - octet_length(value)"
    )
