"""Document fingerprints: a Merkle tree over paragraphs and sections.

Sections are separated by blank lines, paragraphs by line feeds. The hash of a section
is made from the hashes of its paragraphs, and the root from those of the sections, so
two texts are equal exactly if their roots are. After the root, a fingerprint lists the
branches: sections separated by ``/``, paragraphs by ``,`` and, within a paragraph, short
marks of its clauses separated by ``.``. Where two roots differ, the differing branches
tell where the texts do. Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm.neighbours import with_next
from lookalike.llm.tables import read_table

# A clause ends with a sign or the letter e before a blank: frequent in any text, and independent of what precedes.
CLAUSE_END = r"(?<=[.,;:!?|e] )"


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: ``root:branches``. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def section_hash(section: Column) -> Column:
        return F.md5(F.array_join(F.transform(F.split(section, "\n"), F.md5), ""))

    def section_marks(section: Column) -> Column:
        return F.array_join(F.transform(F.split(section, "\n"), paragraph_marks), ",")

    def paragraph_marks(paragraph: Column) -> Column:
        return F.array_join(F.transform(F.split(paragraph, CLAUSE_END), lambda c: F.hex(F.shiftrightunsigned(F.xxhash64(c), 32))), ".")

    sections = F.split(text, "\n\n")
    root = F.sha2(F.array_join(F.transform(sections, section_hash), ""), 256)
    return F.concat(root, F.lit(":"), F.array_join(F.transform(sections, section_marks), "/"))


def likeness(left: Column, right: Column) -> Column:
    """How much two fingerprints have in common: 1 for equal texts, else the share of common clauses in the longer list."""

    def marks(print_: Column) -> Column:
        return F.array_distinct(F.split(F.substring_index(print_, ":", -1), "[/,.]"))

    a, b = marks(left), marks(right)
    share = F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))
    return F.when(left == right, F.lit(1.0)).otherwise(share)


def changed_sections(left: Column, right: Column) -> Column:
    """Numbers (from 0) of the sections in which two fingerprints differ."""
    a, b = (F.split(F.substring_index(p, ":", -1), "/") for p in (left, right))
    numbers = F.sequence(F.lit(0), F.greatest(F.size(a), F.size(b)) - 1)
    return F.filter(numbers, lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i)))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and how alike they are.

    The edited text has its second half replaced by the beginning of the next document.
    Reads ``doc_id`` and ``text``; a null text counts as empty. One row for each input row.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("fingerprint", fingerprint(F.col("text"))), "doc_id", ["text", "fingerprint"])
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.left("text", n_chars - half), F.left("next_text", half))
    rows = rows.select("doc_id", n_chars.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    rows = rows.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of all documents, compared with an edited copy and with the next document."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
