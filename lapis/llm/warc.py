"""Web archives: writing captures as WARC records, and putting their records together again.

A capture is a response (or a revisit of an equal one), the request and the crawler's metadata. The
latter two name the response's record in ``WARC-Concurrent-To``. Archives are written with Spark's
text writer: the blank lines that end a record are its line separator.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapis.llm.text import spread

END = "\r\n\r\n"

#: Payloads of fewer bytes are stored again instead of being referred to.
LEAST_REVISITED = 1000

#: Records in a file, which one task reads record by record.
RECORDS_IN_FILE = 6000

#: Payload bytes that a reading task hands on together.
BYTES_AT_ONCE = 1 << 23

_RECORD = {
    "record_id": pa.string(), "type": pa.string(), "concurrent_to": pa.string(), "refers_to": pa.string(),
    "uri": pa.string(), "digest": pa.string(), "head": pa.string(), "payload": pa.binary(),
}


def _record_id(*parts: Column | str) -> Column:
    """A record id made from what tells the record apart, so that a task run again repeats it."""
    digest = F.md5(F.to_json(F.struct(*(F.coalesce(p.cast("string"), F.lit("")).alias(f"p{k}") if isinstance(p, Column) else F.lit(p).alias(f"p{k}") for k, p in enumerate(parts)))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column | str, record: Column, block: Column, content_type: str, **fields: Column) -> Column:
    """One record without the blank lines after it; headers without a value are left out."""
    lines = {
        "WARC-Type": kind if isinstance(kind, Column) else F.lit(kind), "WARC-Record-ID": record,
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        **{k.replace("_", "-"): v for k, v in fields.items()},
        "Content-Type": F.lit(content_type), "Content-Length": F.octet_length(block).cast("string"),
    }
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{k}: "), v) for k, v in lines.items()))
    return F.concat(head, F.lit(END), block)


def write_captures(pages: DataFrame, path: str) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a capture under ``path``.

    Of equal payloads of at least ``LEAST_REVISITED`` bytes, that with the largest ``page_id`` is a
    response and the others revisit it. A null html is an empty payload. Line breaks in a url are
    escaped.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", "%0A").alias("url"), html.alias("html"), F.sha1(html).alias("digest"))
    shared = (
        rows.filter(F.octet_length("html") >= LEAST_REVISITED).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    rows = rows.join(spread(shared), "digest", "left")
    again = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    me = _record_id("response", F.col("page_id"), F.col("digest"))
    digest, uri = F.concat(F.lit("sha1:"), "digest"), F.col("url")
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit(END))
    main = _record(
        F.when(again, "revisit").otherwise("response"), me, F.when(again, head).otherwise(F.concat(head, "html")), "application/http; msgtype=response",
        WARC_Target_URI=uri, WARC_Payload_Digest=digest,
        WARC_Profile=F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        WARC_Refers_To=F.when(again, _record_id("response", F.col("original"), F.col("digest"))),
    )
    request = _record(
        "request", _record_id("request", F.col("page_id"), F.col("digest")),
        F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1" + END)), "application/http; msgtype=request",
        WARC_Target_URI=uri, WARC_Concurrent_To=me,
    )
    metadata = _record(
        "metadata", _record_id("metadata", F.col("page_id"), F.col("digest")),
        F.concat(F.lit("page_id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")), "application/warc-fields",
        WARC_Target_URI=uri, WARC_Concurrent_To=me,
    )
    records = rows.select(F.explode(F.array(main, request, metadata)).alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_IN_FILE).text(path)


def parse_records(pieces: Iterable[bytes]) -> Iterator[tuple]:
    """The records of archives, in the order of ``_RECORD``, each as long as it says it is.

    Archives are given in pieces of any size, one after the other; only one record is held at a time.
    """
    pieces, data = iter(pieces), b""

    def more(least: int) -> bool:
        """Read on until there are so many bytes; False at the end."""
        nonlocal data
        size, parts = len(data), [data]
        while size < least and (piece := next(pieces, None)) is not None:
            parts.append(piece)
            size += len(piece)
        data = b"".join(parts)
        return size >= least

    while True:
        while (start := data.find(b"WARC/")) < 0:
            data = data[-4:]
            if not more(len(data) + 1):
                return
        data = data[start:]
        while (end := data.find(b"\r\n\r\n")) < 0:
            if not more(len(data) + 1):
                raise ValueError("an archive ends within a record")
        lines = data[:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = end + 4 + int(fields["content-length"])
        if not more(size):
            raise ValueError("an archive ends within a record")
        block, data = data[end + 4 : size], data[size:]
        head, payload = b"", block
        if fields.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
        names = ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-payload-digest")
        yield (*map(fields.get, names), head.decode("utf-8", "replace"), payload)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped archives under ``path``, one row each.

    ``size`` and ``sha1`` are those of the payload as read, so that later steps which need no more of
    it do not move it.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What the reader took for line ends belongs to the records.
        pieces = (piece + END.encode() for batch in batches for piece in batch["value"].to_pylist())
        rows, size = [], 0

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), _RECORD.values(), strict=True)], names=list(_RECORD))

        for row in parse_records(pieces):
            rows.append(row)
            size += len(row[-1])
            if size > BYTES_AT_ONCE or len(rows) == 1000:
                yield made()
                rows, size = [], 0
        if rows:
            yield made()

    lines = spark.read.option("lineSep", END).option("pathGlobFilter", "*.gz").text(path).select(F.col("value").cast("binary").alias("value"))
    records = lines.mapInArrow(run, ", ".join(f"{n} {'binary' if n == 'payload' else 'string'}" for n in _RECORD))
    return records.withColumns({"size": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")})


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: its response or revisit, with the request and metadata nested in it.

    Requests and metadata are joined to the record that they are concurrent to; a capture may lack
    either. ``metadata`` is a map of its fields. ``revisits`` has the first response's payload size
    and metadata, if the archives hold it.
    """
    beside = records.filter(F.col("type").isin("request", "metadata")).groupBy(F.col("concurrent_to").alias("record_id")).agg(
        F.max(F.when(F.col("type") == "request", F.struct("uri", "head"))).alias("request"),
        F.max(F.when(F.col("type") == "metadata", F.col("payload").cast("string"))).alias("fields"),
    )
    fields = F.str_to_map(F.regexp_replace("fields", r"\r\n$", ""), F.lit("\r\n"), F.lit(": "))
    captures = records.filter(F.col("type").isin("response", "revisit")).join(beside, "record_id", "left").select(
        "record_id", "uri", "type", "digest", "refers_to", "payload", "size", "sha1", "request", fields.alias("metadata"),
    )
    first = captures.filter("type = 'response'").groupBy(F.col("record_id").alias("_first")).agg(
        F.max(F.struct("size", F.to_json("metadata").alias("metadata"))).alias("revisits"),
    )
    # Responses join by their own id, not all by null.
    revisits = F.struct("revisits.size", F.from_json("revisits.metadata", "map<string,string>").alias("metadata"))
    captures = captures.withColumn("_first", F.coalesce("refers_to", "record_id")).join(spread(first), "_first", "left").drop("_first")
    return captures.withColumn("revisits", F.when((F.col("type") == "revisit") & F.col("revisits").isNotNull(), revisits))
