"""Document fingerprints as hash trees over sections, paragraphs and sentences.

Equal texts have equal roots.  Where roots differ, the sections, paragraphs and
sentences whose hashes differ show where the texts do.  All of it is column
expressions, evaluated where the text is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION_END = r"(?<=\n\n)"
PARAGRAPH_END = r"(?<=\n)"
#: A sentence with the white space after it; one that runs on is cut every 64 characters.
SENTENCE = r"[^.!?]{0,64}+[.!?]\s*+|[^.!?]{1,64}+"
BRANCH_DIGITS = 8


def _node(children: Column) -> Column:
    return F.md5(F.array_join(children, ""))


def merkle_tree(text: Column) -> Column:
    """``struct<root, sections: array<struct<hash, paragraphs: array<struct<hash, sentences>>>>>``.

    A missing text counts as an empty one, whose tree has no sentences.  The
    pieces of a text join up to the text again, so texts that differ anywhere,
    also in white space, differ in a sentence hash.
    """

    def paragraph(piece: Column) -> Column:
        return F.transform(F.regexp_extract_all(piece, F.lit(SENTENCE), F.lit(0)), F.md5)

    def with_hash(name: str, value: Column, hashes: Column) -> Column:
        return F.struct(_node(hashes).alias("hash"), value.alias(name))

    def section(piece: Column) -> Column:
        sentences = F.transform(F.split(piece, PARAGRAPH_END), paragraph)
        return F.transform(sentences, lambda s: with_hash("sentences", s, s))

    whole = F.coalesce(text, F.lit(""))
    sections = F.transform(
        F.transform(F.split(whole, SECTION_END), section),
        lambda p: with_hash("paragraphs", p, p["hash"]),
    )
    # bound once, so that the tree is not built again for its root
    return F.transform(
        F.array(sections), lambda s: F.struct(F.sha2(F.array_join(s["hash"], ""), 256).alias("root"), s.alias("sections"))
    )[0]


def branches(tree: Column) -> Column:
    """The sentence hashes of a tree in reading order, shortened."""
    paragraphs = F.flatten(tree["sections"]["paragraphs"])
    return F.transform(F.flatten(paragraphs["sentences"]), lambda h: F.substring(h, 1, BRANCH_DIGITS))


def fingerprint(tree: Column) -> Column:
    """The tree as text: its root, a dash and the shortened sentence hashes."""
    return F.concat(tree["root"], F.lit("-"), F.array_join(branches(tree), ""))


def fingerprint_branches(print_: Column) -> Column:
    """The set of sentence hashes that a fingerprint holds."""
    start = 64 + 2
    pieces = F.regexp_extract_all(F.substring(print_, start, 1 << 30), F.lit(f".{{{BRANCH_DIGITS}}}"), F.lit(0))
    return F.array_distinct(pieces)


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints share, from 0 to 1.

    Equal roots give 1 without a look at the branches; otherwise it is the
    number of common sentence hashes over that of the larger set.
    """
    one, other = fingerprint_branches(a), fingerprint_branches(b)
    shared = F.size(F.array_intersect(one, other)) / F.greatest(F.size(one), F.size(other))
    return F.when(F.substring(a, 1, 64) == F.substring(b, 1, 64), 1.0).otherwise(F.coalesce(shared, F.lit(0.0)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions (section, paragraph; from 0) in tree ``a`` whose paragraph is not in tree ``b``.

    Sections with a hash that ``b`` has too are skipped whole.
    """
    known_sections = b["sections"]["hash"]
    known = F.flatten(b["sections"]["paragraphs"])["hash"]

    def inside(section: Column, s: Column) -> Column:
        found = F.transform(
            section["paragraphs"],
            lambda p, i: F.when(~F.array_contains(known, p["hash"]), F.struct(s.alias("section"), i.alias("paragraph"))),
        )
        return F.when(F.array_contains(known_sections, section["hash"]), F.slice(found, 1, 0)).otherwise(found)

    return F.filter(F.flatten(F.transform(a["sections"], inside)), lambda x: x.isNotNull())
