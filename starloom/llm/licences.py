"""Licence scan by looking up canonical digests.

A text is brought to canonical form and hashed; equal digests mean the same
licence up to case, punctuation, white space, copyright lines and equivalent
spellings.  Only entire texts match: a document as a whole, and each of its lines,
where a notice usually stands alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_maps import named

#: (spelling, its equivalent), each a whole word in lower case.
EQUIVALENTS = [
    ("licence", "license"), ("licences", "licenses"), ("licenced", "licensed"), ("sub license", "sublicense"),
    ("non infringement", "noninfringement"), ("merchantibility", "merchantability"), ("https", "http"),
    ("favour", "favor"), ("organisation", "organization"), ("acknowledgement", "acknowledgment"),
    ("copyright owner", "copyright holder"), ("copyright owners", "copyright holders"),
]
#: A line that begins as a copyright statement does, not one where the word just happens to come first.
_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n©(]*(?:copyright[ \t:]*(?:\(c\)|©|[0-9]{4}|by )|©|\(c\)[ \t]*(?:[0-9]{4}|copyright))"
                   r"[^\n]*$")


def canonical(text: Column) -> Column:
    """Lower case words with single spaces, without copyright lines, in one spelling each."""
    out = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}]+", " ")
    for spelling, equivalent in EQUIVALENTS:
        out = F.replace(out, F.lit(f" {spelling} "), F.lit(f" {equivalent} "))
    return F.trim(out)


def digest(text: Column) -> Column:
    """SHA-256 of the canonical form."""
    return F.sha2(canonical(F.concat(F.lit(" "), text, F.lit(" "))), 256)


def find_licences(docs: DataFrame, known: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id``, ``licence``, ``line``) for each known licence text in ``docs``.

    ``known`` has ``licence`` and ``text``; of one text under two licences the
    first by name counts.  ``line`` is the line number from 1, or 0 where the
    whole document is the licence (its single line is then not listed again).
    Null, empty and merely punctuated texts match nothing; repeated rows are listed
    each; empty tables give an empty one.
    """
    blank = digest(F.lit(""))
    digests = known.select("licence", digest(F.col("text")).alias("digest")).groupBy("digest").agg(
        F.min("licence").alias("licence")).filter(F.col("digest") != blank)
    whole = named(text)
    lines = F.split(whole, "\n")
    units = F.when(F.size(lines) > 1, F.concat(F.array(whole), lines)).otherwise(F.array(whole))
    return (docs.select(named(id).alias("id"), F.posexplode(units).alias("line", "unit"))
            .select("id", "line", digest(F.col("unit")).alias("digest"))
            .join(digests, "digest").select(F.col("id").alias(id), "licence", "line"))
