"""Web archives (WARC): writing pages, normalising whole-file gzip, and reading by offset.

Some tools compress a WARC file as one gzip stream, so that a record can only be reached by
inflating everything before it. The normaliser inflates such a file once, writes every
record as a gzip member of its own, and writes an index of the members' offsets beside the
file. After that, many tasks can read one archive, each from where it needs.

Files go through ``pyarrow.fs``, so a folder may be local, HDFS or an object store. Every
attempt of a task writes files of its own name, and only those of the attempt that Spark
accepted are listed, so a lost executor leaves nothing half-written in the result.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.session import Scratch

GZIP = zlib.MAX_WBITS | 16
READ_BYTES = 1 << 20
#: Compressed bytes of an archive that one task reads.
SPLIT_BYTES = 8 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Not part of the standard, which allows further fields: the length of the payload that a revisit leaves out.
LENGTH_FIELD = "X-Payload-Length"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    number = (record or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def encode_record(page_id: int | None, url: str | None, html: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record without it if ``refers_to`` is given."""
    digest = base64.b32encode(hashlib.sha1(html, usedforsecurity=False).digest()).decode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        LENGTH_FIELD: len(html),
        "Content-Type": "application/http;msgtype=response",
    }
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": SAME_PAYLOAD}
    body = HTTP_HEAD + (html if refers_to is None else b"")
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(body)}).items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + body + b"\r\n\r\n"


def split_records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Whole records of an inflated WARC stream; holds one record and one chunk at a time."""
    held, need = bytearray(), 0
    for chunk in chunks:
        held += chunk
        while held:
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                size = re.search(rb"(?im)^content-length:[ \t]*(\d+)", held[:end])
                if not held.startswith(b"WARC/") or not size:
                    raise ValueError("not a WARC record")
                need = end + 4 + int(size[1]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError("the archive ends within a record")


def parse_record(record: bytes) -> dict:
    """The fields of a record, with lower-case names, and its ``payload`` after the HTTP head."""
    head, _, body = record[:-4].partition(b"\r\n\r\n")
    fields = (line.partition(": ") for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    return {name.lower(): value for name, _, value in fields} | {"payload": body.partition(b"\r\n\r\n")[2]}


def inflate(file) -> Iterator[bytes]:
    """The content of an open gzip file of one or more members, piece by piece."""
    member = zlib.decompressobj(GZIP)
    while data := file.read(READ_BYTES):
        while data:
            yield member.decompress(data, READ_BYTES)
            data = member.unconsumed_tail
            if member.eof:
                data, member = member.unused_data, zlib.decompressobj(GZIP)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` as WARC files of one gzip stream each, one file per partition.

    ``pages`` has page_id, url, html and refers_to. Lazily returns ``path`` of each file: store
    the result before using it twice, as each run writes files anew.
    """

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, stream, some = f"{root}/{uuid.uuid4().hex}.warc.gz", zlib.compressobj(wbits=GZIP), False
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in batch.astype(object).itertuples(index=False):
                    page = None if pd.isna(page_id) else int(page_id)
                    refers = None if pd.isna(refers_to) else int(refers_to)
                    out.write(stream.compress(encode_record(page, url, (html or "").encode("utf-8", "surrogatepass"), refers, date)))
                    some = True
            out.write(stream.flush())
        if some:
            yield pd.DataFrame({"path": [path]})

    return pages.select("page_id", "url", "html", "refers_to").mapInPandas(run, "path string")


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite each gzipped WARC file of ``files`` (``path``, within ``folder``) with one member per record.

    A file ``x.warc.gz`` of random name and its index ``x.warc.gz.idx``, one JSON line for each
    record, are written to ``folder``. Lazily returns the index: path, offset, length.
    """

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        for source in (p for batch in batches for p in batch["path"]):
            target, at, index = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, []
            with (
                store.open_input_stream(source, compression=None) as file,
                store.open_output_stream(target, compression=None) as out,
                store.open_output_stream(f"{target}.idx", compression=None) as sidecar,
            ):
                for record in split_records(inflate(file)):
                    member = zlib.compressobj(wbits=GZIP)
                    data = member.compress(record) + member.flush()
                    out.write(data)
                    sidecar.write(json.dumps({"offset": at, "length": len(data)}).encode() + b"\n")
                    index.append((target, at, len(data)))
                    at += len(data)
                    if len(index) == 10_000:
                        yield pd.DataFrame(index, columns=["path", "offset", "length"])
                        index = []
            yield pd.DataFrame(index, columns=["path", "offset", "length"])

    return files.mapInPandas(run, "path string, offset long, length long")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload of each indexed record.

    The length and digest of a response are taken from the payload read; a revisit has an empty
    ``payload`` and tells those of the payload it refers to.
    """
    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, members in batch.groupby("path", sort=False):
                rows, size = [], 0
                with store.open_input_file(path) as file:
                    for offset, length in zip(members["offset"].tolist(), members["length"].tolist()):
                        file.seek(offset)
                        r = parse_record(zlib.decompress(file.read(length), GZIP))
                        kind, payload = r["warc-type"], r["payload"]
                        if kind == "response":
                            told = len(payload), base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()
                        else:
                            told = int(r[LENGTH_FIELD.lower()]), r["warc-payload-digest"].removeprefix("sha1:")
                        rows.append((page_of(r["warc-record-id"]), r.get("warc-target-uri"), kind, page_of(r.get("warc-refers-to")), *told, payload))
                        size += len(payload)
                        if size > 16 * READ_BYTES:
                            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    compressed = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-compressed // SPLIT_BYTES))
    spread = index.repartition(tasks, "path", F.expr(f"offset div {SPLIT_BYTES}")).sortWithinPartitions("path", "offset")
    return spread.mapInPandas(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    )


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, html, refers_to: of pages with equal html, all but that of largest page_id refer to it.

    Pages of fewer than ``least_bytes`` bytes, and pages that repeat the largest page_id, refer to none.
    """
    scratch = Scratch(pages.sparkSession)
    body = F.coalesce(F.col("html"), F.lit(""))
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", body.alias("html"), F.sha2(body, 256).alias("same"))
    last = scratch.store(
        known.where(F.octet_length("html") >= least_bytes).groupBy("same").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n"), "last"
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last"))
    return known.join(last, "same", "left").select("page_id", "url", "html", refers.alias("refers_to"))


def archive_and_read(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to WARC archives, normalise them, and read every record back.

    ``pages`` needs page_id, url and html; other columns are ignored. Columns: see ``read_records``.

    * A null html is an empty payload; empty payloads are equal to each other.
    * A null url leaves the field out and comes back null; blanks and control characters in a
      url are percent-encoded.
    * Repeated rows are written and read back each on their own. A page without page_id is a
      revisit of an equal page that has one.
    * An empty table gives an empty result.
    """
    scratch = Scratch(pages.sparkSession)
    files = scratch.store(write_archives(mark_revisits(pages, least_bytes), f"{scratch.root}/monolithic"), "files")
    each = files.repartition(max(1, files.count()))
    index = scratch.store(normalise_archives(each, f"{scratch.root}/archives"), "index")
    return read_records(index, f"{scratch.root}/archives")
