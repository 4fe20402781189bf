"""Workbook decoding and the three feed jobs on small generated workbooks."""

import datetime as dt
import io
import zipfile

import pandas as pd

from heatpanel.plans.workbook_jobs import WorkbookFeeds
from heatpanel.sources.workbooks import _decode_batches, decode_workbook

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_xlsx(sheets):
    """A minimal .xlsx: ``sheets`` is [(name, {(row, col): value})]; str values become shared strings,
    dt.date values date-styled serials, numbers plain numbers."""
    shared, cells_xml = [], []
    for _, cells in sheets:
        rows = {}
        for (r, c), v in cells.items():
            ref = "".join(chr(65 + c) if c < 26 else "A" + chr(65 + c - 26) for _ in [0]) + str(r + 1)
            if isinstance(v, str):
                if v.startswith("inline:"):
                    x = f'<c r="{ref}" t="inlineStr"><is><t>{v[7:]}</t></is></c>'
                else:
                    shared.append(v)
                    x = f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
            elif isinstance(v, dt.date):
                x = f'<c r="{ref}" s="1"><v>{(v - dt.date(1899, 12, 30)).days}</v></c>'
            else:
                x = f'<c r="{ref}"><v>{v}</v></c>'
            rows.setdefault(r, []).append((c, x))
        body = "".join(f'<row r="{r + 1}">' + "".join(x for _, x in sorted(cs)) + "</row>" for r, cs in sorted(rows.items()))
        cells_xml.append(f'<worksheet {NS}><sheetData>{body}</sheetData></worksheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
            + "</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                       f'relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
        rels += ('<Relationship Id="rS" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
                 'sharedStrings" Target="sharedStrings.xml"/>'
                 '<Relationship Id="rT" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
                 'styles" Target="styles.xml"/>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/>'
                                    f'</cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, x in enumerate(cells_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", x)
    return buf.getvalue()


def test_decode_cells():
    data = make_xlsx([("Notes", {(0, 0): "made-up notes"}),
                      ("Data", {(2, 0): "Date", (2, 2): "inline:Bullish", (3, 0): dt.date(2024, 1, 4), (3, 2): 0.25,
                                (4, 0): "1/11/2024", (4, 2): 5.0})])
    cells = decode_workbook(data)
    assert (0, "Notes", 0, 0, "made-up notes") in cells
    assert (1, "Data", 2, 2, "Bullish") in cells
    assert (1, "Data", 3, 0, "2024-01-04") in cells
    assert (1, "Data", 3, 2, "0.25") in cells
    assert (1, "Data", 4, 2, "5") in cells


def _files(spark, items):
    rows = [(p, dt.datetime(2026, 1, 1), len(b), bytearray(b)) for p, b in items]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length bigint, content binary")


def test_feed_jobs(spark):
    # made-up survey and margin workbooks
    sentiment = make_xlsx([("Notes", {(0, 0): "read me"}),
                           ("S", {(0, 0): "Title", (2, 0): "Reported Date", (2, 1): "Bullish 8-week avg",
                                  (2, 2): "Bullish", (2, 3): "Bearish",
                                  (3, 0): dt.date(2024, 1, 4), (3, 1): 0.9, (3, 2): 0.5, (3, 3): 0.25,
                                  (4, 0): "1/11/2024", (4, 2): 0.4, (4, 3): 0.3,
                                  (5, 0): dt.date(2024, 1, 18), (5, 2): "n/a", (5, 3): 0.3,
                                  (6, 0): dt.date(2024, 2, 1), (6, 2): 0.6, (6, 3): 0.2})])
    margin = make_xlsx([("M", {(0, 0): "Month", (0, 1): "Debit balance", (0, 2): "Debit other",
                               (1, 0): "2024-02-01", (1, 1): "1,200", (2, 0): "2024-02-15", (2, 1): "1,300",
                               (3, 0): "2024-01-01", (3, 1): 1000})])
    decoy = make_xlsx([("M", {(0, 0): "Month", (0, 1): "Debit", (1, 0): "2024-02-01", (1, 1): 9})])
    files = _files(spark, [("landing/MK1/aaii_2024.xlsx", sentiment), ("landing/MK1/data/AAII_2023.xlsx", sentiment),
                           ("landing/MK1/margin_2024.xlsx", margin), ("landing/MK1/margin_debt_2024.xlsx", decoy),
                           ("landing/MK2/naaim.xlsx", b"not a zip")])
    wf = WorkbookFeeds(files)
    chosen = {(r["market"], r["feed"]): (r["path"], r["n_candidates"]) for r in wf.chosen.collect()}
    # "data/AAII_2023.xlsx" sorts after "aaii_2024.xlsx" in binary order
    assert chosen[("MK1", "sentiment")] == ("landing/MK1/data/AAII_2023.xlsx", 2)
    assert chosen[("MK1", "margin")] == ("landing/MK1/margin_2024.xlsx", 1)
    cols = {(r["feed"], r["role"]): r["col_idx"] for r in wf.columns.filter("market = 'MK1'").collect()}
    assert cols[("sentiment", "bullish")] == 2 and cols[("sentiment", "bearish")] == 3 and cols[("margin", "value")] == 1
    s = {r["date"]: r["aaii_spread"] for r in wf.sentiment().collect()}
    assert abs(s[dt.date(2024, 1, 31)] - ((0.25 + 0.1) / 2)) < 1e-12 and abs(s[dt.date(2024, 2, 29)] - 0.4) < 1e-12
    m = {r["date"]: r["margin_debt"] for r in wf.margin().collect()}
    assert m == {dt.date(2024, 2, 29): 1300.0, dt.date(2024, 1, 31): 1000.0}
    status = {(r["market"], r["feed"]): (r["status"], r["n_rows"]) for r in wf.feed_status().collect()}
    assert status[("MK1", "sentiment")] == ("ok", 2)
    assert status[("MK1", "exposure")] == ("no_file", 0)
    assert status[("MK2", "exposure")] == ("bad_file", 0)


def test_exposure_means_and_files_that_cannot_be_read(spark):
    # a made-up survey; its header has no date, so the first row of the first sheet counts as one
    exposure = make_xlsx([("N", {(0, 0): "Week", (0, 1): "Bearish mean", (0, 2): "Mean exposure", (0, 3): "Average",
                                 (1, 0): dt.date(2024, 1, 3), (1, 2): 40, (1, 3): 1, (2, 0): dt.date(2024, 1, 10), (2, 2): 61.5,
                                 (3, 0): dt.date(2024, 1, 31), (3, 3): 5,  # a week without a reading
                                 (4, 0): "2/7/2024", (4, 2): "-12", (5, 0): "Notes", (5, 2): 99})])
    wf = WorkbookFeeds(_files(spark, [("landing/A/naaim_2024.xlsx", exposure), ("landing/B/naaim.xlsx", b"not a zip")]))
    assert {(r["market"], r["date"]): r["naaim"] for r in wf.exposure().collect()} == {
        ("A", dt.date(2024, 1, 31)): 50.75, ("A", dt.date(2024, 2, 29)): -12.0}
    picked = {(r["market"], r["role"]): (r["col_idx"], r["header_text"]) for r in wf.columns.collect()}
    # an unreadable file keeps the assumed place of its dates, but has no text there and no values
    assert picked == {("A", "date"): (0, "Week"), ("A", "value"): (2, "Mean exposure"), ("B", "date"): (0, None), ("B", "value"): (None, None)}


def test_each_file_is_handed_on_before_the_next_is_decoded():
    book = make_xlsx([("Data", {(0, 0): "Date", (0, 1): "Value"})])
    files = pd.DataFrame({"path": ["a.xlsx", "b.xlsx", "c.xlsx"], "content": [book, b"made-up broken file", book]})
    frames = list(_decode_batches(iter([files])))
    assert [f["path"].unique().tolist() for f in frames] == [["a.xlsx"], ["b.xlsx"], ["c.xlsx"]]
    assert [len(f) for f in frames] == [3, 1, 3]
    assert frames[1]["decode_error"].notna().all()
