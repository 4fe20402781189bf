"""Spreadsheet workbooks (.xlsx) to a cell table, and the file-selection rules.

A workbook is a zip of XML parts.  Each file is one row of the manifest (as a
``binaryFile`` scan gives it); ``mapInPandas`` decodes the files of a batch
with ``zipfile`` and ``xml.etree`` and emits one row per non-empty cell, plus
one status row per file so undecodable files are reported, not fatal.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECODED_SCHEMA = ("path string, sheet_idx int, sheet_name string, row_idx int, col_idx int, text string, "
                  "is_status boolean, decode_error string")

# Built-in number formats that display a date or time.
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
# Day serials count from this date (the 1900 system, with its leap-year quirk folded in).
_SERIAL_EPOCH = _dt.date(1899, 12, 30)
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _children(el, name):
    return [c for c in el if _local(c.tag) == name]


def _text_of(el) -> str:
    """Text of a string item: its <t>, or the <t> of each rich-text run; phonetic runs skipped."""
    parts = []
    for ch in el:
        name = _local(ch.tag)
        if name == "t":
            parts.append(ch.text or "")
        elif name == "r":
            parts.extend(t.text or "" for t in ch if _local(t.tag) == "t")
    return "".join(parts)


def _is_date_format(code: str) -> bool:
    code = re.sub(r'"[^"]*"', "", code)
    code = re.sub(r"\[[^\]]*\]", "", code)
    code = re.sub(r"\\.", "", code).lower()
    return any(ch in code for ch in "dmy")


def _date_styles(z: zipfile.ZipFile, styles_path: str | None) -> set[int]:
    if not styles_path or styles_path not in z.namelist():
        return set()
    root = ET.fromstring(z.read(styles_path))
    custom = {}
    for nf in root.iter():
        if _local(nf.tag) == "numFmt":
            custom[int(nf.get("numFmtId", "-1"))] = nf.get("formatCode", "")
    out = set()
    for cx in root.iter():
        if _local(cx.tag) == "cellXfs":
            for i, xf in enumerate(_children(cx, "xf")):
                fid = int(xf.get("numFmtId", "0"))
                if fid in _BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                    out.add(i)
            break
    return out


def _col_index(ref: str) -> tuple[int | None, int | None]:
    m = re.match(r"^\$?([A-Za-z]+)\$?(\d+)$", ref or "")
    if not m:
        return None, None
    col = 0
    for ch in m.group(1).upper():
        col = col * 26 + (ord(ch) - 64)
    return int(m.group(2)) - 1, col - 1


def number_text(v: float) -> str:
    """Shortest decimal form of a number, without exponent ("5", "0.25", "-0.0759")."""
    return np.format_float_positional(float(v), trim="-")


def _resolve(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(base_dir, target))


def decode_workbook(content: bytes) -> list[tuple[int, str, int, int, str]]:
    """All non-empty cells of a workbook as (sheet_idx, sheet_name, row_idx, col_idx, text)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    names = set(z.namelist())
    wb_path = "xl/workbook.xml"
    root_rels = "_rels/.rels"
    if root_rels in names:
        for rel in ET.fromstring(z.read(root_rels)):
            if rel.get("Type", "").endswith("/officeDocument"):
                wb_path = _resolve("", rel.get("Target"))
    wb_dir = posixpath.dirname(wb_path)
    rels_path = posixpath.join(wb_dir, "_rels", posixpath.basename(wb_path) + ".rels")
    targets, shared_path, styles_path = {}, None, None
    if rels_path in names:
        for rel in ET.fromstring(z.read(rels_path)):
            t = _resolve(wb_dir, rel.get("Target", ""))
            typ = rel.get("Type", "")
            targets[rel.get("Id")] = t
            if typ.endswith("/sharedStrings"):
                shared_path = t
            elif typ.endswith("/styles"):
                styles_path = t
    shared_path = shared_path or (posixpath.join(wb_dir, "sharedStrings.xml")
                                  if posixpath.join(wb_dir, "sharedStrings.xml") in names else None)
    styles_path = styles_path or posixpath.join(wb_dir, "styles.xml")
    shared = []
    if shared_path and shared_path in names:
        for si in ET.fromstring(z.read(shared_path)):
            if _local(si.tag) == "si":
                shared.append(_text_of(si))
    date_styles = _date_styles(z, styles_path)
    wb = ET.fromstring(z.read(wb_path))
    sheets = [s for s in wb.iter() if _local(s.tag) == "sheet"]
    out = []
    for sheet_idx, sh in enumerate(sheets):
        rid = sh.get(f"{{{_REL_NS}}}id") or sh.get("id")
        path = targets.get(rid) or posixpath.join(wb_dir, f"worksheets/sheet{sheet_idx + 1}.xml")
        if path not in names:
            continue
        ws = ET.fromstring(z.read(path))
        row_pos = -1
        for row in ws.iter():
            if _local(row.tag) != "row":
                continue
            r_attr = row.get("r")
            row_pos = int(r_attr) - 1 if r_attr and r_attr.isdigit() else row_pos + 1
            col_pos = -1
            for c in _children(row, "c"):
                ri, ci = _col_index(c.get("r", ""))
                if ri is None:
                    ri, ci = row_pos, col_pos + 1
                col_pos = ci
                typ = c.get("t", "n")
                v = next((x.text for x in c if _local(x.tag) == "v"), None)
                if typ == "inlineStr":
                    is_el = next((x for x in c if _local(x.tag) == "is"), None)
                    text = _text_of(is_el) if is_el is not None else None
                elif typ == "s":
                    text = shared[int(v)] if v is not None and v.strip().isdigit() and int(v) < len(shared) else None
                elif typ in ("str", "e"):
                    text = v
                elif typ == "b":
                    text = None if v is None else ("TRUE" if v.strip() == "1" else "FALSE")
                elif typ == "d":
                    text = v[:10] if v else None
                else:
                    if v is None or not v.strip():
                        text = None
                    else:
                        num = float(v)
                        s_idx = int(c.get("s", "0") or 0)
                        if s_idx in date_styles:
                            text = (_SERIAL_EPOCH + _dt.timedelta(days=int(np.floor(num)))).isoformat()
                        else:
                            text = number_text(num)
                if text is None or text == "":
                    continue
                out.append((sheet_idx, sh.get("name"), ri, ci, text))
    return out


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One frame per file, so that no more than one file's cells are held at a time."""
    cols = ["path", "sheet_idx", "sheet_name", "row_idx", "col_idx", "text", "is_status", "decode_error"]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                cells = decode_workbook(bytes(content))
                err = None
            except Exception as e:  # a broken file is reported, not fatal
                cells, err = [], f"{type(e).__name__}: {e}"
            recs = [(path, None, None, None, None, None, True, err)]
            recs.extend((path, s, n, r, c, t, False, None) for s, n, r, c, t in cells)
            df = pd.DataFrame.from_records(recs, columns=cols)
            for c in ("sheet_idx", "row_idx", "col_idx"):
                df[c] = df[c].astype("Int32")
            yield df


def decode_files(files: DataFrame) -> DataFrame:
    """Decode every ``.xlsx`` file: cell rows plus one status row per file."""
    return (files.filter(F.col("path").endswith(".xlsx")).select("path", "content")
            .mapInPandas(_decode_batches, DECODED_SCHEMA))


def cells_of(decoded: DataFrame) -> DataFrame:
    return (decoded.filter(~F.col("is_status"))
            .select("path", "sheet_idx", "sheet_name", "row_idx", "col_idx", "text"))


def decode_status(decoded: DataFrame) -> DataFrame:
    """One row per decoded file: ``ok`` and the error text of a failed decode."""
    return (decoded.filter(F.col("is_status"))
            .select("path", F.col("decode_error").isNull().alias("ok"), F.col("decode_error").alias("error")))


def workbook_cells(files: DataFrame) -> DataFrame:
    return cells_of(decode_files(files))
