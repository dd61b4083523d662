"""Cut out passages that occur more than once and have more than some number of words.

Words differ in length, so no number of bytes tells such passages from shorter ones.
Each word is therefore replaced by a code of ``WIDTH`` bytes, and the suffix sort of
``suffix_dedup`` looks for repeated strings of codes: one word more than the number
takes the same bytes everywhere.  Shorter repeated passages stay, also where several
stand in a row.

Words are set apart by white space and compared without the punctuation around them,
which goes with them when they are cut.  So a passage is found whatever mark follows it.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawstar.llm.columns import set_aside
from pawstar.llm.suffix_dedup import repeated_passages, text_key
from pawstar.session import materialize

WIDTH = 5  # bytes of a word's code
WORD = re.compile(r"[^ \t-\r]+")
MARKS = string.punctuation + "“”„‘’‚«»‹›…–—¡¿\xa0\u202f"


def word_codes(text: str | None) -> bytes:
    words = [w.strip(MARKS) or w for w in WORD.findall(text or "")]
    if not words:
        return b""
    codes = pd.util.hash_array(np.array(words, object), categorize=False)
    return codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WIDTH].tobytes()


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words whose codes lie in the spans.  White space goes with
    the word before it."""
    edges = [0, *[m.start() for m in WORD.finditer(text)][1:], len(text)]
    kept, at = [], 0
    for start, end in spans:  # a code at an edge may agree in a few of its bytes
        kept.append(text[at : edges[-(-start // WIDTH)]])
        at = edges[end // WIDTH]
    return "".join([*kept, text[at:]])


def remove_long_passages(docs: DataFrame, words: int = 50) -> DataFrame:
    """``docs`` with all repeated passages of more than ``words`` words cut out of
    ``text``, every occurrence; a text that is repeated as a whole becomes empty and NULL stays NULL.
    ``words`` is 25 at least."""

    def codes(texts: pd.Series) -> pd.Series:
        return pd.Series([word_codes(t) for t in texts], dtype=object)

    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without(t, [(s["start"], s["end"]) for s in own]) for t, own in zip(texts, spans)], dtype=object)

    coded = docs.select(text_key().alias("doc_id"), F.pandas_udf(codes, "binary")("text").alias("text"))
    coded = materialize(coded, "word-codes")  # made once, and in no stage with other Python work
    found = repeated_passages(coded, (words + 1) * WIDTH).select("key", "spans").dropDuplicates(["key"])
    spans = coded.select(F.col("doc_id").alias("_key"), text_key().alias("key")).join(found, "key").select("_key", F.col("spans").alias("_spans"))
    rows, given = set_aside(docs, but="text", _key=text_key(), _text=F.col("text"))
    joined = rows.join(spans.dropDuplicates(["_key"]), "_key", "left")
    held = F.when(F.col("_spans").isNotNull(), F.col("_text"))  # other texts needn't leave Spark
    text = F.coalesce(F.pandas_udf(cut, "string")(held, "_spans"), "_text")
    return joined.select(*given, text.alias("text")).select(*docs.columns)
