"""Words of batches and of slices of batches equal those of a regular expression."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from echoframe.llm.text import text_slices, word_batch, words

TEXTS = ["One two\tTWO", None, "", " é\x1cx  ÉA\n\v", "漢字 " * 400, "x" * 3000, "\r\n", "last"] * 5


@pytest.mark.parametrize("size", [1, 900, 1 << 20])
def test_slices_give_all_words(size):
    got = []
    for part in text_slices(pa.array(TEXTS), size):
        batch = word_batch(part, lower=True)
        got += [[batch.vocabulary[c] for c in batch.codes[a:b]] for a, b in zip(batch.offsets, batch.offsets[1:])]
    assert got == [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in TEXTS]


def test_words_as_column(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string").select("i", words(F.col("t")).alias("w")).collect()
    assert [r.w for r in sorted(rows)] == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
