"""Report jobs against a plain Python reading of the same files.

The brute-force side unpacks with zipfile and gzip, scans tags with a
regular expression and parses XML with ElementTree. Reports built inside
these tests are made up, including the deliberately broken ones.
"""

import gzip
import io
import json
import os
import re
import subprocess
import sys
import xml.etree.ElementTree as ET
import zipfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest


def brute_documents(data_dir):
    docs = []
    for row in pq.read_table(os.path.join(data_dir, "report_files.parquet")).to_pylist():
        path, content = row["path"], row["content"]
        if path.endswith(".zip"):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    members = [(i.filename, z.read(i)) for i in z.infolist() if not i.is_dir()]
            except Exception:
                continue
            docs += [(f"{path}#{name}", data) for name, data in members]
        elif path.endswith(".xml.gz"):
            try:
                docs.append((path, gzip.decompress(content)))
            except Exception:
                continue
        elif path.endswith(".xml"):
            docs.append((path, content))
    out = []
    for source, data in docs:
        try:
            out.append((source, data.decode("utf-8")))
        except UnicodeDecodeError:
            out.append((source, None))
    return out


def brute_tree(text):
    try:
        root = ET.fromstring(text.lstrip("﻿").encode("utf-8"))
    except ET.ParseError:
        return None
    return root


def _clean(node, path):
    found = node.find(path)
    if found is None or found.text is None:
        return None
    return found.text.strip()


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


# A made-up aggregate report with an entity, a leading-zero id and two records.
SAMPLE = ("<?xml version='1.0'?>\n<feedback><report_metadata><org_name>Mail &amp; Co</org_name>"
          "<email>r@example.net</email><report_id>007</report_id><date_range><begin>1704067200"
          "</begin><end>1704153599</end></date_range></report_metadata><policy_published>"
          "<domain>example.org</domain><adkim>r</adkim><aspf>s</aspf><p>reject</p><pct>100</pct>"
          "</policy_published><record><row><source_ip>192.0.2.1</source_ip><count>5</count>"
          "<policy_evaluated><disposition>none</disposition><dkim>pass</dkim><spf>pass</spf>"
          "</policy_evaluated></row></record><record><row><source_ip>192.0.2.2</source_ip>"
          "<count>1</count><policy_evaluated><disposition>reject</disposition><dkim>fail</dkim>"
          "<spf>fail</spf></policy_evaluated></row><auth_results><spf><domain>relay.example.com"
          "</domain><result>softfail</result></spf></auth_results></record></feedback>")


def made_up_files(spark):
    when = datetime(2024, 1, 2)
    rows = [
        ("in/a.xml", SAMPLE.encode()),
        ("in/b.zip", _zip([("one.xml", SAMPLE.replace("007", "008")), ("two.xml", b"\xff\xfe")])),
        ("in/c.xml.gz", gzip.compress(SAMPLE.replace("007", "009").encode())),
        ("in/d.zip", _zip([("x.xml", SAMPLE)])[:40]),
        ("in/e.xml", SAMPLE[:200].encode()),
        ("in/f.xml", b"<feedback><report_metadata><email>x</email></report_metadata></feedback>"),
        ("in/README.txt", b"not a report"),
    ]
    return spark.createDataFrame([(p, when, len(c), c) for p, c in rows],
                                 "path string, modified_at timestamp_ntz, length bigint, content binary")


def _xml_files(spark, *texts):
    rows = [(f"{i}.xml", datetime(2024, 1, 1), len(x), x.encode()) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length bigint, content binary")


def test_folder_stream_reads_files_themselves(spark, scratch):
    from canvass.streaming.feeds import stream_report_folder
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    for row in made_up_files(spark).collect():
        with open(os.path.join(folder, os.path.basename(row.path)), "wb") as fh:
            fh.write(row.content)
    base = os.path.join(scratch, "stream")
    out = stream_report_folder(spark, folder, f"{base}/table", f"{base}/quarantine",
                               f"{base}/checkpoint", max_files_per_trigger=3)
    names = sorted(r.source_file.rsplit("/", 1)[-1] for r in out.collect())
    assert names == ["a.xml", "b.zip#one.xml", "c.xml.gz", "e.xml"]


def brute_chosen_records(data_dir):
    """Records of the smallest-named copy of each (org_name, report_id)."""
    docs = {}
    for source, text in brute_documents(data_dir):
        root = brute_tree(text) if text is not None else None
        if root is None or root.tag != "feedback":
            continue
        key = (_clean(root, "report_metadata/org_name"), _clean(root, "report_metadata/report_id"))
        if key not in docs or source < docs[key][0]:
            docs[key] = (source, root)
    out = []
    for key, (source, root) in docs.items():
        begin = _clean(root, "report_metadata/date_range/begin")
        for rec in root.findall("record"):
            count = _clean(rec, "row/count")
            out.append({"key": key, "source": source, "ip": _clean(rec, "row/source_ip"),
                        "count": int(count) if count is not None else None,
                        "dkim": _clean(rec, "row/policy_evaluated/dkim"),
                        "spf": _clean(rec, "row/policy_evaluated/spf"),
                        "domain": _clean(root, "policy_published/domain"),
                        "disposition": _clean(rec, "row/policy_evaluated/disposition"),
                        "begin": int(begin) if begin is not None else None})
    return out
