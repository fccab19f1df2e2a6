"""Fill-in-the-middle training texts: a text is cut at two random unit ranks, and the
middle part moves behind the suffix, so that a left-to-right model learns to fill gaps.

Cut ranks are ranks of units (characters, or matches of a pattern such as words). An
indexable skip list over the units finds where a rank lies in the text: every link of an
express lane knows how many units and how many characters it spans, and a search adds
these up while it descends."""

from __future__ import annotations

import re
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import corpus_table

#: One link in so many also starts a link of the lane above.
FAN = 16

FORMATTED = "n_units long, form string, output string, prefix_chars long, middle_chars long"


class Markers(NamedTuple):
    """The texts that stand before the three parts. None may hold another one's first
    character behind its own, so that a marker never begins inside a part."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class Lane(NamedTuple):
    below: np.ndarray  # for each link, the link of the next lane down that starts with it
    units: np.ndarray
    chars: np.ndarray


def skip_list(widths: np.ndarray, chance: np.random.Generator) -> list[Lane]:
    """Lanes from the sparsest to the one that holds every unit; ``widths`` are the units'
    lengths in characters."""
    lanes = [Lane(np.arange(0), np.ones(len(widths), dtype=np.int64), widths)]
    while len(lanes[-1].units) > FAN:
        dense = lanes[-1]
        starts = chance.integers(0, FAN, len(dense.units), dtype=np.uint8) == 0
        starts[0] = True
        below = np.flatnonzero(starts)
        lanes.append(Lane(below, np.add.reduceat(dense.units, below), np.add.reduceat(dense.chars, below)))
    return lanes[::-1]


def chars_before(lanes: list[Lane], rank: int) -> int:
    """Characters in the first ``rank`` units."""
    link = chars = 0
    for number, lane in enumerate(lanes):
        if number:
            link = int(lanes[number - 1].below[link])
        while link < len(lane.units) and lane.units[link] <= rank:
            rank -= int(lane.units[link])
            chars += int(lane.chars[link])
            link += 1
        if not rank:
            break
    return chars


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Lengths of the units: single characters, or matches of ``unit`` together with what lies
    between them and the match before. A rest behind the last match is a unit too."""
    if unit is None:
        return np.ones(len(text), dtype=np.int64)
    ends = [0, *(match.end() for match in unit.finditer(text) if match.end() > match.start())]
    return np.diff(ends if ends[-1] == len(text) else [*ends, len(text)])


def moved(text: str, key: str, unit: re.Pattern | None, markers: Markers, plain: int, spm: int) -> tuple:
    """``(n_units, form, output, prefix_chars, middle_chars)`` of one text. All choices come from
    the SHA-256 digest of ``key``."""
    digest = sha256(key.encode()).digest()
    first, second, stays, order = (int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))
    widths = unit_widths(text, unit)
    n = len(widths)
    if not text or any(marker in text for marker in markers) or stays % 100 >= 100 - plain:
        return n, "plain", text, None, None
    lanes = skip_list(widths, np.random.default_rng(first))
    start, end = (chars_before(lanes, rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    head, body, tail = markers.prefix + text[:start], text[start:end], markers.suffix + text[end:]
    form, parts = ("spm", (tail, head)) if order % 100 < spm else ("psm", (head, tail))
    return n, form, "".join((*parts, markers.middle, body)), start, end - start


def put_back(output: str, form: str, markers: Markers = Markers()) -> str:
    """The text that ``output`` was made from."""
    if form == "plain":
        return output
    rest, middle = output.split(markers.middle)
    if form == "spm":
        suffix, prefix = rest.removeprefix(markers.suffix).split(markers.prefix)
    else:
        prefix, suffix = rest.removeprefix(markers.prefix).split(markers.suffix)
    return prefix + middle + suffix


def with_moved_middles(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    out: str = "fim",
    unit: str | None = None,
    markers: Markers = Markers(),
    seed: int = 1,
    plain: int = 10,
    spm: int = 20,
) -> DataFrame:
    """``docs`` with a struct column ``out``: ``n_units``, ``form``, ``output``, ``prefix_chars`` and
    ``middle_chars``.

    ``form`` is ``plain`` (the text as it is) for ``plain`` percent of the texts, for empty ones
    and for those that contain a marker; of the others, ``spm`` percent have the suffix first
    and the rest (``psm``) the prefix. Cuts fall between units, anywhere with equal chance, and
    depend on ``seed`` and the id alone, so a repeated run gives the same result and rows that
    share an id are cut by the same draw. A null text counts as empty, a null id as empty
    text. An empty table gives an empty result; a column already named ``out`` is replaced."""
    if any(marker[:1] in other[1:] for marker in markers for other in markers) or len({m[:2] for m in markers}) < 3:
        raise ValueError("markers must differ in their first two characters and not hold a first character twice")
    pattern = re.compile(unit) if unit else None

    @F.arrow_udf(FORMATTED)
    def formatted(keys: pa.Array, texts: pa.Array) -> pa.Array:
        rows = [moved(text.as_py(), key.as_py(), pattern, markers, plain, spm) for key, text in zip(keys, texts)]
        columns = list(zip(*rows)) or [()] * 5
        kinds = {"n_units": pa.int64(), "form": pa.string(), "output": pa.string()}
        kinds |= {"prefix_chars": pa.int64(), "middle_chars": pa.int64()}
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], list(kinds))

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    return docs.withColumn(out, formatted(key, F.coalesce(F.col(text_col).cast("string"), F.lit(""))))


def restored_text(output: str = "fim.output", form: str = "fim.form", markers: Markers = Markers()):
    """Column with the original text, rebuilt from the output and its form alone."""

    @F.arrow_udf("string")
    def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([put_back(o.as_py(), f.as_py(), markers) for o, f in zip(outputs, forms)], pa.string())

    return restored(F.col(output), F.col(form))


def moved_middles_job(spark: SparkSession, tables: str) -> DataFrame:
    """All ``documents`` in fill-in-the-middle form: digests of the output and of the text
    rebuilt from it."""
    docs = with_moved_middles(corpus_table(spark, tables, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.col("fim.n_units").alias("n"),
        "fim.form",
        "fim.prefix_chars",
        "fim.middle_chars",
        F.sha2("fim.output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"),
    )
