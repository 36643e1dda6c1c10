"""Split log text into top-level JSON values, in parallel over line chunks.

A landing file's text is its lines joined by newlines. It holds a sequence of
top-level JSON values: several may share a line, and a pretty-printed value may
span lines. A value that fails to parse becomes one ``bad`` reject that runs from
the value's first character to the end of the line where the parser noticed the
error; reading resumes on the next line.

Files can be very large (one backfill dump may hold a large share of all lines),
so a file is never handled by one task. Lines are cut into chunks of
``chunk_lines`` consecutive line numbers and every chunk is parsed on its own,
assuming it starts between values. A value still open at the end of a chunk is a
*tail*. The next chunk of the file is then parsed again with that tail in front
of it. Repeating until no chunk's input changes gives exactly the sequential
result, and only the few chunks next to a cut value are parsed twice.

Every value gets ``seq``, its 1-based position among the values and rejects of
its file, from per-chunk counts and a prefix sum over chunks.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressa.session import checkpoint_root, ship_package
from impressa.sources.tables import small_side, stored

DEFAULT_CHUNK_LINES = 4096

# The eight impression fields read from every object.
IMPRESSION_FIELDS = (
    "fluentd_time",
    "track_id",
    "page_id",
    "block_id",
    "search_term",
    "position",
    "region",
    "platform",
)


_WS = re.compile(r"[ \t\n\r]*")


class _FloatText(float):
    """A parsed JSON float that remembers how it was written."""

    def __new__(cls, text: str):
        value = float.__new__(cls, text)
        value.text = text
        return value


class _IntText(int):
    """A parsed JSON integer that remembers how it was written."""


def _integer(text: str) -> int:
    """Most integers as they are; ``-0`` and very long ones, which Python refuses to convert, keep their text."""
    if text != "-0" and len(text) < 4000:
        return int(text)
    value = _IntText(0)
    value.text = text
    return value


class _NotJson(ValueError):
    """``NaN`` or ``Infinity``, which Python's decoder takes but JSON lacks."""


def _no_constant(name: str):
    raise _NotJson(name)


_DECODER = json.JSONDecoder(parse_float=_FloatText, parse_int=_integer, parse_constant=_no_constant)


def _whole_characters(text: str) -> str:
    """The text with halves of surrogate pairs, which UTF-8 can't hold, replaced by U+FFFD."""
    if text.isascii():
        return text
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


_ABSENT = object()

# One-letter JSON type codes: 'n' null, 's' string, 'i' integer, 'f' other
# number, 'b' boolean, 'o' object, 'r' array ('-' marks an absent field).
_CODES = {
    type(None): "n",
    bool: "b",
    str: "s",
    int: "i",
    _IntText: "i",
    float: "f",
    _FloatText: "f",
    dict: "o",
    list: "r",
    object: "-",
}


def type_code(value) -> str:
    return _CODES[type(value)]


def json_text(value) -> str | None:
    """Text of a field value: strings as they are, other values as JSON."""
    if value is None:
        return None
    if isinstance(value, str):
        return _whole_characters(value)
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, (_FloatText, _IntText)):
        return value.text
    if isinstance(value, int):
        return str(value)
    return _whole_characters(json.dumps(value, ensure_ascii=False, separators=(",", ":")))


def split_values(text: str, open_end: bool):
    """Yield ``(start, kind, raw, obj)`` for each value or reject in ``text``.

    ``kind`` is 'object', 'array', 'scalar' or 'bad'. When ``open_end`` is true
    and the text ends inside a value, the last item has kind ``None``: the
    value needs more input.
    """
    n = len(text)
    pos = _WS.match(text, 0).end()
    while pos < n:
        try:
            obj, end = _DECODER.raw_decode(text, pos)
        except json.JSONDecodeError as err:
            if err.pos >= n and open_end:
                yield pos, None, text[pos:], None
                return
            line_end = text.find("\n", err.pos)
            if line_end < 0:
                line_end = n
            yield pos, "bad", text[pos:line_end], None
            pos = _WS.match(text, line_end).end()
            continue
        except (RecursionError, _NotJson) as err:
            at = text.find(str(err), pos) if isinstance(err, _NotJson) else pos
            line_end = text.find("\n", at)
            if line_end < 0:
                line_end = n
            yield pos, "bad", text[pos:line_end], None
            pos = _WS.match(text, line_end).end()
            continue
        if isinstance(obj, dict):
            kind = "object"
        elif isinstance(obj, list):
            kind = "array"
        else:
            kind = "scalar"
        yield pos, kind, text[pos:end], obj
        pos = _WS.match(text, end).end()


def object_keys(obj: dict) -> tuple[list[str], str]:
    """The top-level keys in first-appearance order, with their type codes."""
    return [_whole_characters(k) for k in obj], "".join([_CODES[type(v)] for v in obj.values()])


_ROW_CODES: dict[tuple[type, ...], str] = {}


def _raw_fields(obj: dict) -> tuple[list[str | None], str]:
    """The impression fields, in which strings may still hold halves of surrogate pairs."""
    get = obj.get
    values = [get(name, _ABSENT) for name in IMPRESSION_FIELDS]
    types = tuple(map(type, values))
    codes = _ROW_CODES.get(types)
    if codes is None:
        codes = _ROW_CODES[types] = "".join([_CODES[t] for t in types])
    return [v if t is str else str(v) if t is int else None if v is _ABSENT else json_text(v) for v, t in zip(values, types)], codes


def impression_fields(obj: dict) -> tuple[list[str | None], str]:
    """Texts and type codes of the impression fields."""
    texts, codes = _raw_fields(obj)
    return [t and _whole_characters(t) for t in texts], codes


_SCAN_FIELDS = [
    T.StructField("file_name", T.StringType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("lseq", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("ktypes", T.StringType()),
    T.StructField("fvals", T.ArrayType(T.StringType())),
    T.StructField("ftypes", T.StringType()),
    T.StructField("tail", T.BooleanType()),
    T.StructField("parsed_in", T.LongType()),
]
SCAN_SCHEMA = T.StructType(_SCAN_FIELDS)
_ARROW_SCHEMA = pa.schema(
    [(f.name, {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}.get(f.dataType.simpleString(), pa.list_(pa.string()))) for f in _SCAN_FIELDS]
)


def _parse_chunk(lines: pa.Table, keep_text: bool = True, keep_keys: bool = True) -> pa.Table:
    """Parse one chunk of one file, with an optional carried-in open value.

    ``keep_text`` and ``keep_keys`` drop the value text and the key lists from
    the output when a job does not need them (an open tail always keeps its
    text, which the next chunk needs).
    """
    file_name, chunk = lines["file_name"][0].as_py(), lines["chunk"][0].as_py()
    by_number = dict(zip(lines["line_no"].to_pylist(), lines["body"].to_numpy()))
    line_nos = sorted(by_number)
    bodies = [by_number[n] for n in line_nos]

    carry = None
    if "c_text" in lines.column_names and lines["c_text"][0].is_valid:
        carry = tuple(lines[c][0].as_py() for c in ("c_owner", "c_lseq", "c_line", "c_text"))
    prefix = carry[3] + "\n" if carry else ""
    text = prefix + "\n".join(bodies)

    places, kinds, raws, all_keys, all_ktypes, fields, all_ftypes = [], [], [], [], [], [], []
    for pos, kind, raw, obj in split_values(text, open_end=True):
        keys = ktypes = ftypes = None
        if kind == "object":
            texts, ftypes = _raw_fields(obj)
            fields += texts
            if keep_keys:
                keys, ktypes = object_keys(obj)
        places.append(pos)
        kinds.append(kind)
        raws.append(raw if keep_text or kind is None else None)
        all_keys.append(keys)
        all_ktypes.append(ktypes)
        all_ftypes.append(ftypes)

    n = len(places)
    starts = np.cumsum([len(prefix), *(len(body) + 1 for body in bodies[:-1])])
    at = np.asarray(line_nos)[np.searchsorted(starts, places, side="right") - 1]
    owners, lseqs = np.full(n, chunk), np.arange(1, n + 1)
    if carry and n and places[0] == 0:
        owners[0], lseqs, at[0] = carry[0], lseqs - 1, carry[2]
        lseqs[0] = carry[1]
    columns = {
        "file_name": pa.repeat(pa.scalar(file_name, pa.string()), n),
        "chunk": owners,
        "lseq": lseqs,
        "line_no": at,
        "kind": kinds,
        "text": raws,
        "keys": all_keys,
        "ktypes": all_ktypes,
        "fvals": _field_lists(fields, np.array([codes is not None for codes in all_ftypes], dtype=bool)),
        "ftypes": all_ftypes,
        "tail": [kind is None for kind in kinds],
        "parsed_in": np.full(n, chunk),
    }
    arrays = [column if isinstance(column, pa.Array) else pa.array(column, field.type) for column, field in zip(columns.values(), _ARROW_SCHEMA)]
    return pa.table(arrays, schema=_ARROW_SCHEMA)


def _field_lists(texts: list[str | None], is_object: np.ndarray) -> pa.Array:
    """The impression fields of all objects, one after the other, as one list for each object and null for other rows."""
    try:
        flat = pa.array(texts, pa.string())
    except UnicodeEncodeError:
        flat = pa.array([t and _whole_characters(t) for t in texts], pa.string())
    ends = np.concatenate([[0], np.cumsum(is_object) * len(IMPRESSION_FIELDS)]).astype("int32")
    return pa.ListArray.from_arrays(pa.array(ends), flat, mask=pa.array(~is_object))


def _with_chunks(lines: DataFrame, chunk_lines: int) -> DataFrame:
    return lines.select(
        "file_name",
        "line_no",
        "body",
        F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long").alias("chunk"),
    )


def scan_values(
    lines: DataFrame,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    keep_text: bool = True,
    keep_keys: bool = True,
    numbered: bool = True,
    cached: bool = False,
) -> DataFrame:
    """Every top-level JSON value and reject of every file in ``lines``.

    ``lines`` has ``file_name``, ``line_no`` and ``body``; rows equal in
    ``file_name`` and ``line_no`` are copies of one line. The result has one row
    per value or reject: ``file_name``, ``seq``, ``line_no`` (where it starts),
    ``kind`` ('object', 'array', 'scalar' or 'bad'), ``text`` (its exact source
    text), and for objects ``keys``/``ktypes`` (distinct top-level keys in
    first-appearance order and their type codes) and ``fvals``/``ftypes`` (the
    eight impression fields, last value of a repeated key). Without
    ``keep_text`` or ``keep_keys`` those columns are null, which saves moving
    them out of the Python workers. Without ``numbered``, ``seq`` is null, which
    saves a count of all values and a join with it. The parsed values are stored as files,
    or with ``cached``, for a selection of files, in the session's cache.
    """

    def parse(chunk: pa.Table) -> pa.Table:
        return _parse_chunk(chunk, keep_text, keep_keys)

    ship_package(lines.sparkSession)
    chunked = _with_chunks(lines, chunk_lines)
    group_cols = ["file_name", "chunk"]
    # A set number of partitions, since Spark would size them by the zipped lines and leave cores idle.
    dealt = chunked.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), *group_cols)
    parsed = dealt.groupBy(*group_cols).applyInArrow(parse, SCAN_SCHEMA)
    fresh = parsed.persist() if cached else stored(parsed, "json-values")

    w = Window.partitionBy("file_name").orderBy("chunk")
    links = small_side(chunked.select("file_name", "chunk").distinct().withColumn("next_chunk", F.lead("chunk").over(w)))

    def tails_of(df: DataFrame) -> DataFrame:
        return df.filter("tail").select(
            "file_name",
            F.col("parsed_in").alias("chunk"),
            F.col("chunk").alias("c_owner"),
            F.col("lseq").alias("c_lseq"),
            F.col("line_no").alias("c_line"),
            F.col("text").alias("c_text"),
        )

    carry_cols = ["c_owner", "c_lseq", "c_line", "c_text"]
    checkpoint_root(chunked.sparkSession)
    # Round 0 reads the stored parse; later rounds checkpoint their small
    # state so the plan does not grow with the number of rounds.
    tails = small_side(tails_of(fresh))
    used = tails.limit(0)
    redone = []  # (round, values parsed again, keys of the chunks parsed again)
    while not tails.isEmpty() or redone:
        expected = (
            tails.join(links, ["file_name", "chunk"])
            .where(F.col("next_chunk").isNotNull())
            .select("file_name", F.col("next_chunk").alias("chunk"), *carry_cols)
        )
        e = expected.alias("e")
        u = used.alias("u")
        same = F.lit(True)
        for c in carry_cols:
            same = same & F.col(f"e.{c}").eqNullSafe(F.col(f"u.{c}"))
        needs = (
            e.join(u, ["file_name", "chunk"], "full_outer")
            .where(~same)
            .select("file_name", "chunk", *[F.col(f"e.{c}").alias(c) for c in carry_cols])
            .checkpoint()
        )
        n_needs = needs.count()
        if n_needs == 0:
            break
        keys = needs.select("file_name", "chunk")
        redo_in = _lines_of_chunks(lines, chunked, needs, n_needs, chunk_lines).join(
            _maybe_broadcast(needs, n_needs), ["file_name", "chunk"]
        )
        redo = redo_in.groupBy(*group_cols).applyInArrow(parse, SCAN_SCHEMA).checkpoint()
        redone.append((len(redone) + 1, redo, keys))
        tails = (
            tails.join(_maybe_broadcast(keys, n_needs), ["file_name", "chunk"], "left_anti")
            .unionByName(tails_of(redo))
            .checkpoint()
        )
        used = (
            used.join(_maybe_broadcast(keys, n_needs), ["file_name", "chunk"], "left_anti")
            .unionByName(needs.where(F.col("c_text").isNotNull()))
            .checkpoint()
        )

    items = fresh.filter(~F.col("tail")).withColumn("round", F.lit(0))
    if redone:
        latest = None
        for r, redo, keys in redone:
            items = items.unionByName(redo.filter(~F.col("tail")).withColumn("round", F.lit(r)))
            tagged = keys.select("file_name", F.col("chunk").alias("parsed_in"), F.lit(r).alias("latest"))
            latest = tagged if latest is None else latest.unionByName(tagged)
        latest = latest.groupBy("file_name", "parsed_in").agg(F.max("latest").alias("latest"))
        items = (
            items.join(latest, ["file_name", "parsed_in"], "left")
            .where(F.col("round") == F.coalesce(F.col("latest"), F.lit(0)))
            .drop("latest")
        )
    items = items.drop("round")
    # A value still open at the end of a file's last chunk is bad up to the end of the file.
    unfinished = (
        tails.join(links, ["file_name", "chunk"])
        .where(F.col("next_chunk").isNull())
        .select(
            "file_name",
            F.col("c_owner").alias("chunk"),
            F.col("c_lseq").alias("lseq"),
            F.col("c_line").alias("line_no"),
            F.lit("bad").alias("kind"),
            F.col("c_text").alias("text"),
            F.lit(None).cast("array<string>").alias("keys"),
            F.lit(None).cast("string").alias("ktypes"),
            F.lit(None).cast("array<string>").alias("fvals"),
            F.lit(None).cast("string").alias("ftypes"),
            F.lit(False).alias("tail"),
            F.col("chunk").alias("parsed_in"),
        )
    )
    items = items.unionByName(unfinished)
    value_columns = ["line_no", "kind", "text", "keys", "ktypes", "fvals", "ftypes"]
    if not numbered:
        return items.select("file_name", F.lit(None).cast("long").alias("seq"), *value_columns)

    counts = items.groupBy("file_name", "chunk").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1))
    offsets = small_side(counts.select("file_name", "chunk", F.coalesce(before, F.lit(0)).alias("offset")))
    return items.join(offsets, ["file_name", "chunk"]).select(
        "file_name",
        (F.col("offset") + F.col("lseq")).alias("seq"),
        *value_columns,
    )


BROADCAST_ROWS = 200_000
PUSHDOWN_CHUNKS = 256


def _lines_of_chunks(lines: DataFrame, chunked: DataFrame, needs: DataFrame, n: int, chunk_lines: int) -> DataFrame:
    """Lines of the chunks in ``needs``.

    For a few chunks the file names and line-number ranges become a filter the
    Parquet scan can use to skip row groups, instead of reading every line again.
    """
    if n > PUSHDOWN_CHUNKS:
        return chunked
    cond = None
    for row in needs.select("file_name", "chunk").collect():
        lo = row["chunk"] * chunk_lines
        one = (F.col("file_name") == row["file_name"]) & (F.col("line_no") >= lo) & (
            F.col("line_no") < lo + chunk_lines
        )
        cond = one if cond is None else cond | one
    return _with_chunks(lines.where(cond), chunk_lines)


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a side whose row count is known and small."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
