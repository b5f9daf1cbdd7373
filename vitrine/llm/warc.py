"""Derived records of a web archive: metadata and plain text of each response."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.html_text import visible_text

#: What a response record holds; ``headers`` are the named fields of the record.
RESPONSE = "record_id string, target_uri string, date string, headers map<string,string>, payload string"
DERIVED = "record_id string, type string, refers_to string, target_uri string, date string, digest string, record string"
#: Fields that describe the new record itself; all others of the response are carried over.
OWN = ("WARC-Type", "WARC-Record-ID", "WARC-Refers-To", "WARC-Concurrent-To", "WARC-Target-URI", "WARC-Date",
       "WARC-Block-Digest", "WARC-Payload-Digest", "WARC-Truncated", "WARC-Segment-Number", "Content-Type",
       "Content-Length")


def sha1_digest(data: bytes) -> str:
    """A labelled digest as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _line(value: object) -> str:
    """A header value on one line."""
    return " ".join(str(value).split())


def _record(kind: str, ident: str, response: Mapping, content_type: str, block: str, extra: Mapping) -> tuple:
    data = block.encode()
    digest = sha1_digest(data)
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": ident, "WARC-Refers-To": response["record_id"],
        "WARC-Target-URI": response["target_uri"], "WARC-Date": response["date"], **extra,
        "WARC-Block-Digest": digest, "Content-Type": content_type, "Content-Length": len(data),
    }
    own = {name.lower() for name in OWN}
    fields |= {k: v for k, v in (response["headers"] or []) if k.lower() not in own}
    head = "".join(f"{k}: {_line(v)}\r\n" for k, v in fields.items() if v is not None)
    return (ident, kind, response["record_id"], response["target_uri"], response["date"], digest,
            f"WARC/1.1\r\n{head}\r\n{block}")


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in DERIVED.split(", ")]
    for batch in batches:
        rows = []
        for response in batch.to_pylist():
            payload = response["payload"] or ""
            source = dict(response["headers"] or []).get("WARC-Payload-Digest") or sha1_digest(payload.encode())
            origin = f"{response['record_id']}|{response['target_uri']}|{response['date']}|{source}"
            metadata, conversion = (
                f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}|{origin}')}>" for kind in ("metadata", "conversion")
            )
            text = visible_text(payload)
            about = {
                "source-payload-digest": source, "source-length": len(payload.encode()),
                "conversion": conversion, "text-length": len(text),
            }
            about |= {f"source-{k.lower()}": v for k, v in sorted(response["headers"] or [])}
            fields = "".join(f"{k}: {_line(v)}\r\n" for k, v in about.items())
            rows.append(_record("metadata", metadata, response, "application/warc-fields", fields, {}))
            rows.append(_record("conversion", conversion, response, "text/plain; charset=utf-8", text,
                                {"WARC-Concurrent-To": metadata}))
        columns = zip(*rows) if rows else [[] for _ in names]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=names)


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each response record.

    ``responses`` has the columns of ``RESPONSE``; others are not read. Both new records
    refer to the response, keep its address, date and further header fields, and carry the
    digest of their own block; the metadata record lists the response's headers and payload
    digest and names the conversion record. Ids are derived from the response, so a task
    that runs again gives the same ones, and so do repeated rows. A null payload
    counts as empty and gives an empty text; a field that is null is left out of the record.
    """
    names = [f.split()[0] for f in RESPONSE.split(", ")]
    return responses.select(*names).mapInArrow(_derive, DERIVED)


def write_archive(records: DataFrame, path: str) -> None:
    """Write records as archive files, one per partition. The folder must not exist yet."""
    records.select("record").write.option("lineSep", "\r\n\r\n").text(path)
