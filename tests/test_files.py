"""Round trips: feed rows written as raw files and read back."""

import datetime as dt
import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from nightledger.sources.files import (
    read_blacklist_workbooks,
    read_terminal_workbooks,
    read_transaction_files,
)

SHEET = '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{}</sheetData></worksheet>'
WORKBOOK = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml" '
        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/></Relationships>')


def _write_xlsx(path, rows):
    """A minimal workbook: strings as inline strings, dates as day serials."""
    xml_rows = []
    for i, row in enumerate(rows, start=1):
        cells = []
        for j, v in enumerate(row):
            ref = f"{chr(65 + j)}{i}"
            if v is None:
                continue
            if isinstance(v, dt.date):
                cells.append(f'<c r="{ref}"><v>{(v - dt.date(1899, 12, 30)).days}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
        xml_rows.append(f'<row r="{i}">{"".join(cells)}</row>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/worksheets/sheet1.xml", SHEET.format("".join(xml_rows)))


def test_transaction_text_round_trip(spark, tmp_path):
    lines = [("00000000001", "2023-03-01 00:01:02", "1046,40", "9400 0000 0012 3450", "PAYMENT", "SUCCESS", "A0000001"),
             ("00000000002", "01.03.2023 10:00:00", "", "9400 0000 0012 3450", "WITHDRAW", "REJECT", "A0000002")]
    f = tmp_path / "transactions_01032023.txt"
    f.write_text("transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal\n"
                 + "\n".join(";".join(r) for r in lines) + "\n", encoding="utf-8")
    got = read_transaction_files(spark, str(tmp_path / "*.txt")).collect()
    assert [tuple(r)[:7] for r in got] == [lines[0], lines[1][:2] + (None,) + lines[1][3:]]
    assert {r.file_name for r in got} == {"transactions_01032023.txt"}


def test_workbook_round_trip(spark, tmp_path):
    bl = [("date", "passport"), (dt.date(2023, 3, 1), "4030 012345"), (dt.date(2023, 2, 27), "4030 999999")]
    _write_xlsx(tmp_path / "passport_blacklist_01032023.xlsx", bl)
    # made-up terminal rows, including a Cyrillic city with a trailing space and a skipped cell
    term = [("id", "type", "city", "address"), ("P0000001", "POS", "Город ", "ул. Первая, д. 1"),
            ("A0000002", "ATM", None, "ул. Вторая")]
    _write_xlsx(tmp_path / "terminals_01032023.xlsx", term)
    got_bl = read_blacklist_workbooks(spark, str(tmp_path / "passport_blacklist_*")).orderBy("passport_num").collect()
    assert [tuple(r) for r in got_bl] == [(dt.date(2023, 3, 1), "4030 012345", "passport_blacklist_01032023.xlsx"),
                                           (dt.date(2023, 2, 27), "4030 999999", "passport_blacklist_01032023.xlsx")]
    got_t = read_terminal_workbooks(spark, str(tmp_path / "terminals_*")).orderBy(F.col("terminal_id").desc()).collect()
    assert [tuple(r)[:4] for r in got_t] == [term[1], term[2]]
