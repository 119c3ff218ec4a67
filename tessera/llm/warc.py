"""Web archives: pages as WARC records, and one ordered index over all archive files."""

from __future__ import annotations

import gzip
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.url_filter import host_and_path
from tessera.session import fresh_path
from tessera.sources.tables import read_table, written

SMALLEST_SHARED = 1000  # bytes from which equal payloads are stored once
ARCHIVE_BYTES = 1 << 28
RUN = 50_000  # index entries sorted at a time
MERGED = 250_000  # index entries per merging task
_ENTRY = pa.schema([("run", pa.string()), ("place", pa.int64()), ("url_key", pa.string()), ("captured_at", pa.string()),
                    ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_ENTRY_COLUMNS = ("run string, place long, url_key string, captured_at string, page_id long, file string, "
                  "offset long, length long")


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed on its own so that it can be read at its offset."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:capture:{page_id}>", "WARC-Date": date,
            "WARC-Payload-Digest": f"sha1:{b32encode(sha1(payload).digest()).decode()}"}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:capture:{refers_to}>"
        payload = b""
    head["Content-Type"] = "application/http; msgtype=response"
    head["Content-Length"] = str(len(http) + len(payload))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + http + payload + b"\r\n\r\n", 3, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a WARC record below ``folder``.

    The payload is the html in UTF-8, null counting as empty.  Of records with equal payloads
    of ``SMALLEST_SHARED`` bytes or more, the one with the largest page_id is a response and
    the others revisit it; a row without an id revisits only rows with one.  Other columns
    are ignored.

    Returns the index entries of each file in sorted runs.  A file counts only through its
    entries, so files that a lost task left behind are never read.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    host, path = host_and_path(F.col("url"))
    query = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^?#]*(\?[^#]*)", 1)
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path, query)
    rows = pages.select("page_id", "url", key.alias("url_key"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= SMALLEST_SHARED, F.sha1(F.encode("html", "utf-8"))))
    shared = (rows.where("digest is not null").groupBy("digest")
              .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("kept_id")), F.col("kept_id"))
    # Copies of one payload may be a third of all pages; adaptive execution splits them over tasks.
    rows = rows.join(shared, "digest", "left").select("page_id", "url", "url_key", "html", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, offset, entries = None, "", 0, []

        def sorted_run() -> pa.RecordBatch:
            label = uuid.uuid4().hex
            entries.sort(key=_order)
            rows = [(label, place, *entry) for place, entry in enumerate(entries)]
            entries.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ENTRY)], schema=_ENTRY)

        for batch in batches:
            for page_id, url, url_key, html, refers_to in zip(*batch.columns):
                if out is None or offset > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(name, compression=None)
                data = _record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date)
                out.write(data)
                entries.append((url_key.as_py(), date, page_id.as_py(), name, offset, len(data)))
                offset += len(data)
                if len(entries) == RUN:
                    yield sorted_run()
        if out:
            out.close()
        if entries:
            yield sorted_run()

    return rows.mapInArrow(run, _ENTRY_COLUMNS)


def _order(entry: tuple) -> tuple:
    """URL key, time, then page id with null first."""
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


class LoserTree:
    """Merges sorted lists: each inner node remembers the loser of its last comparison, so
    the next smallest entry costs one comparison per level."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs, self.at = runs, [0] * len(runs)
        self.losers = [-1] * len(runs)
        for leaf in range(len(runs)):
            self._play(leaf)

    def _key(self, leaf: int) -> tuple:
        """Finished runs come last."""
        at, run = self.at[leaf], self.runs[leaf]
        return (0, _order(run[at]), leaf) if at < len(run) else (1, (), leaf)

    def _play(self, leaf: int) -> None:
        node = (leaf + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:
                self.losers[node] = leaf
                return
            if self._key(self.losers[node]) < self._key(leaf):
                self.losers[node], leaf = leaf, self.losers[node]
            node //= 2
        self.losers[0] = leaf

    def __iter__(self) -> Iterator[tuple]:
        for _ in range(sum(map(len, self.runs))):
            winner = self.losers[0]
            yield self.runs[winner][self.at[winner]]
            self.at[winner] += 1
            self._play(winner)


def merge_index(runs: DataFrame) -> DataFrame:
    """Merge the sorted runs into one index ordered by URL key, time and page id.

    Each task merges the parts of all runs that fall into its range of the order, at most
    about ``MERGED`` entries.  Returns the entries with ``range`` and ``place``, which number
    the whole order.
    """
    tasks = runs.count() // MERGED + 1
    parts = (runs.repartitionByRange(tasks, "url_key", "captured_at", "page_id", "run")
             .sortWithinPartitions("run", "place"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: dict[str, list[tuple]] = {}
        for batch in batches:
            for run, _, *entry in zip(*(c.to_pylist() for c in batch.columns)):
                lists.setdefault(run, []).append(tuple(entry))
        part, rows = str(TaskContext.get().partitionId()), []
        for place, entry in enumerate(LoserTree(list(lists.values())) if lists else ()):
            rows.append((part, place, *entry))
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ENTRY)], schema=_ENTRY)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ENTRY)], schema=_ENTRY)

    return parts.mapInArrow(merge, _ENTRY_COLUMNS).withColumn("range", F.col("run").cast("int")).drop("run")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists from the archives below ``folder``.

    Returns page_id, url_key, payload_bytes, payload_digest (SHA-1 in hex), record_type and
    refers_to.  A response's payload is checked against its digest.
    """
    names = ["page_id", "url_key", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    rows = (index.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .select("page_id", "url_key", "file", "offset", "length"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            out = []
            for page_id, url_key, path, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if path != name:
                    name, file = path, store.open_input_file(path)
                file.seek(offset)
                head, http, payload = gzip.decompress(file.read(length)).split(b"\r\n\r\n", 2)
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                size = int(http.rsplit(b"Content-Length: ", 1)[1])
                refers = fields.get("WARC-Refers-To", "<urn:capture:None>")[13:-1]
                payload = payload[:-4]
                if fields["WARC-Type"] == "response" and (len(payload) != size or sha1(payload).digest() != digest):
                    raise ValueError(f"damaged record in {path} at {offset}")
                out.append((page_id, url_key, size, digest.hex(), fields["WARC-Type"], None if refers == "None" else int(refers)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return rows.mapInArrow(run, "page_id long, url_key string, payload_bytes long, payload_digest string, "
                                "record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index the archives, and read every record back."""
    folder = fresh_path(spark, "archives")
    folder = folder if "://" in folder else f"file://{folder}"
    runs = written(write_archives(read_table(spark, data_dir, "pages"), folder), "archive-runs")
    return read_archives(written(merge_index(runs), "archive-index"), folder)
