"""DuckDB SQL stating what the upload jobs in ``uploads.py`` return.

A field is a run of double-quoted segments (a doubled quote inside) and of
characters that are neither a comma nor a quote; with a comma appended to
the line every field ends in one, so the fields are the successive matches.
"""

from __future__ import annotations

from tillroll.plans.sales_sql import _FEED

_FIELD = '((?:"(?:[^"]|"")*"|[^,"])*),'


def _unquote(expr: str) -> str:
    inner = f"replace(substr({expr}, 2, length({expr}) - 2), '\"\"', '\"')"
    value = f"CASE WHEN length({expr}) >= 2 AND starts_with({expr}, '\"') AND suffix({expr}, '\"') THEN {inner} ELSE {expr} END"
    return f"nullif({value}, '')"


_RAW = {c: _unquote(f"fields[{i + 1}]") for i, c in enumerate(_FEED)}
_QUANTITY = f"CASE WHEN regexp_full_match({_RAW['quantity']}, '[+-]?[0-9]+') THEN TRY_CAST({_RAW['quantity']} AS INTEGER) END"
_PRICE_TEXT = f"trim({_RAW['unit_price']}, ' ')"
_PRICE = (
    f"CASE WHEN regexp_full_match({_PRICE_TEXT}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    f"OR {_PRICE_TEXT} IN ('NaN', 'Infinity', '-Infinity') THEN TRY_CAST({_PRICE_TEXT} AS DOUBLE) END"
)

PARSED_RECORDS_CTES = f"""
stripped AS (
  SELECT source_file, line_no, line_text,
    CASE WHEN suffix(line_text, chr(13)) THEN left(line_text, length(line_text) - 1) ELSE line_text END AS line
  FROM feed_lines),
headers AS (
  SELECT source_file, min(line_no) AS first_no,
    regexp_replace(arg_min(line, line_no), '^' || chr(65279), '') AS header
  FROM stripped GROUP BY source_file),
records AS (
  SELECT s.source_file, s.line_no, s.line_text, s.line,
    regexp_extract_all(s.line || ',', '{_FIELD}', 1) AS fields
  FROM stripped s JOIN headers h USING (source_file)
  WHERE s.line_no <> h.first_no AND trim(s.line, ' ') <> '' AND s.line <> h.header),
parsed AS (
  SELECT {", ".join(f"{_RAW[c]} AS {c}" if c not in ("quantity", "unit_price") else (f"{_QUANTITY} AS quantity" if c == "quantity" else f"{_PRICE} AS unit_price") for c in _FEED)},
    source_file, line_no, line_text, len(fields) AS field_count,
    {_RAW['quantity']} AS quantity_text, {_RAW['unit_price']} AS price_text
  FROM records)"""

READ_DELIVERY_CSV = f"WITH {PARSED_RECORDS_CTES}\nSELECT {', '.join(_FEED)}, source_file, line_no FROM parsed"

CSV_BAD_RECORDS = f"""WITH {PARSED_RECORDS_CTES}
SELECT source_file, line_no, line_text, problem FROM (
  SELECT *, CASE WHEN field_count <> 11 THEN 'field_count'
                 WHEN quantity_text IS NOT NULL AND quantity IS NULL THEN 'quantity'
                 WHEN price_text IS NOT NULL AND unit_price IS NULL THEN 'unit_price' END AS problem
  FROM parsed)
WHERE problem IS NOT NULL"""

UNION_BATCHES = f"""WITH {PARSED_RECORDS_CTES}
SELECT {', '.join(_FEED)}, source_file FROM txn_feed
UNION ALL
SELECT {', '.join(_FEED)}, source_file FROM parsed"""
