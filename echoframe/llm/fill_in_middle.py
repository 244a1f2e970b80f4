"""Fill-in-the-middle rearrangement of whole texts, and the way back.

A text is cut in two places between tokens (a word with the white space before it).  Marks are
inserted in front of the three parts in a byte buffer, and the parts are exchanged in place:
reversing two neighbouring blocks each on its own and then both together swaps them.  The same
rotations, applied to a rearranged text, give back the original byte for byte.
"""

from __future__ import annotations

import hashlib
import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.text import read_documents, text_slices

PLAIN, PSM, SPM = "plain", "psm", "spm"
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
REARRANGED = "n_tokens long, form string, prefix_chars long, middle_chars long, output string"


class Marks(NamedTuple):
    """Strings set in front of prefix, suffix and middle."""

    prefix: bytes = b"<P>"
    suffix: bytes = b"<S>"
    middle: bytes = b"<M>"

    def check(self) -> None:
        """Marks must be found again without doubt, so none may begin as another one ends."""
        if not all(self) or len(set(self)) < len(self):
            raise ValueError("marks must be different and not empty")
        for a, b in itertools.product(self, repeat=2):
            if (a != b and a in b) or any(a.endswith(b[:k]) for k in range(1, len(b))):
                raise ValueError(f"marks {a!r} and {b!r} can overlap")


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:middle`` and ``middle:end`` by three reversals."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, form: str, marks: Marks) -> bytearray:
    """The marked parts of a text cut at two byte positions, in the order of ``form``."""
    buffer = bytearray(text)
    for at, mark in ((second, marks.suffix), (first, marks.middle), (0, marks.prefix)):
        buffer[at:at] = mark
    middle = len(marks.prefix) + first
    suffix = len(marks.middle) + len(marks.prefix) + second
    rotate(buffer, middle if form == PSM else 0, suffix, len(buffer))
    return buffer


def restore(output: bytes, form: str, marks: Marks) -> bytearray:
    """The text that ``rearrange`` was given."""
    buffer = bytearray(output)
    if form == PLAIN:
        return buffer
    last = marks.middle if form == PSM else marks.prefix
    rotate(buffer, buffer.index(marks.suffix), buffer.index(last), len(buffer))
    for mark in marks:
        at = buffer.index(mark)
        del buffer[at:at + len(mark)]
    return buffer


def token_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, where texts begin, byte positions behind every token, and the number of each text's first token."""
    edges = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))])
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    space = IS_SPACE[data]
    # A token ends where a word does, and at the end of its text.
    ends = np.zeros(len(data) + 1, bool)
    ends[1:-1] = ~space[:-1] & space[1:]
    ends[edges[1:][np.diff(edges) > 0]] = True
    ends = np.flatnonzero(ends)
    return data, edges, ends, np.searchsorted(ends, edges, side="right")


def rearrange_texts(ids: list, texts: pa.Array, rate: int, suffix_first: int, seed: int, marks: Marks) -> pa.Array:
    data, edges, ends, tokens = token_ends(texts)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    rows = []
    for k, (doc, text) in enumerate(zip(ids, texts.cast(pa.binary()).to_pylist())):
        n = int(tokens[k + 1] - tokens[k])
        digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).digest()
        one, two, chance, order = (int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))
        if not text or chance % 100 >= rate or any(mark in text for mark in marks):
            rows.append((n, PLAIN, None, None, text))
            continue
        start = edges[k]
        first, second = (int(ends[tokens[k] + cut - 1]) if cut else int(start) for cut in sorted((one % (n + 1), two % (n + 1))))
        form = SPM if order % 100 < suffix_first else PSM
        rows.append((n, form, int(chars[first] - chars[start]), int(chars[second] - chars[first]),
                     bytes(rearrange(text, first - int(start), second - int(start), form, marks))))
    n, form, prefix, middle, output = zip(*rows)
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
         pa.array(output, pa.binary()).cast(pa.string())], ["n_tokens", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, marks: Marks = Marks(),
                   to: str = "fim") -> DataFrame:
    """Rearrange ``rate`` percent of the texts for training on fill-in-the-middle.

    Adds the column ``to``, a struct of ``n_tokens``, ``form`` (``plain``, ``psm`` or ``spm``),
    ``prefix_chars``, ``middle_chars`` (code points, NULL if plain) and ``output``; a column of
    that name is replaced, all others stay.  ``suffix_first`` percent of the rearranged texts
    start with the suffix.  Cuts and form follow from ``seed`` and ``doc_id`` alone, so rows
    with equal ids and texts get equal results; a NULL id draws as an empty one.  NULL texts count as
    empty, and empty texts and texts that contain a mark stay plain.
    """
    marks.check()

    def rearrange_batch(ids: pa.Array, texts: pa.Array) -> pa.Array:
        ids, texts, done, parts = ids.to_pylist(), pc.fill_null(texts, ""), 0, []
        for part in text_slices(texts):
            parts.append(rearrange_texts(ids[done:done + len(part)], part, rate, suffix_first, seed, marks))
            done += len(part)
        return pa.concat_arrays(parts)

    return docs.withColumn(to, F.arrow_udf(rearrange_batch, REARRANGED)(F.col("doc_id").cast("string"), F.col("text")))


def restore_texts(docs: DataFrame, output: str = "fim.output", form: str = "fim.form", marks: Marks = Marks(), to: str = "restored") -> DataFrame:
    """Add the column ``to`` with the original texts, from rearranged texts and their forms alone."""
    marks.check()

    def restore_batch(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip(outputs.cast(pa.binary()), forms)
        return pa.array([bytes(restore(o.as_py(), f.as_py(), marks)) for o, f in pairs], pa.binary()).cast(pa.string())

    return docs.withColumn(to, F.arrow_udf(restore_batch, "string")(F.col(output), F.col(form)))


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange all documents of a folder, restore them, and return digests of both.

    Columns: ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars``, ``output_sha256`` and ``restored_sha256``.
    """
    docs = restore_texts(fill_in_middle(read_documents(spark, tables_dir).select("doc_id", "text")))
    return docs.select(
        "doc_id", F.col("fim.n_tokens").alias("n"), "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2(F.col("fim.output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))
