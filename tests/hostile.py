"""Fuzz a copy of the sample tables to inject far more severe data quality issues.

All values and corruptions are synthetic test data.
"""

from datetime import date, timedelta
from fractions import Fraction
from random import Random

from tests.model.values import (
    STREAM_KEYS,
    InvalidJson,
    RawJsonNumber,
    distinct,
    dump,
    load,
)

_EDGE_CASE_NUMBERS = (
    "0",
    "-0",
    "7",
    "12.0",
    "2.5",
    "2.999",
    "-2.7",
    "0.005",
    "0.015",
    "1.10",
    "0.0000004",
    "9999999.99",
    "9999999.994",
    "10000000",
    "12000000.50",
    "-10000000",
    "1e-05",
    "1E2",
    "999999999999",
    "1000000000000",
    "123456789012345678901234567890",
)
_EDGE_CASE_STRINGS = (
    "",
    " ",
    "\t",
    "\r",
    "nan",
    "None",
    "NoneZ",
    "true",
    "TRUE",
    "false",
    "yes",
    "null",
    " 12",
    "12\n",
    "+5",
    ".5",
    "007",
    "١٢",
    "#5",
    "#true",
    "##",
    '{"a":1}',
    "[1]",
    ' {"position":1}',
    'a"#1',
    "back\\slash",
    "a,b\r\nc",
    "🌿" * 300,
    "É",
    " Cancelled\n",
    "cancelled",
    "Received",
    "Freight",
    "MAIN",
    "main",
    "ReStockBot-1",
    "X_FAILED",
    "XFAILED",
    "COMPLETED",
    "2025-06-01T00:00:00",
    "2025-06-30T12:00:00Z",
    "2025-06-30T23:30:00.999999-02:00",
    "2025-02-30T00:00:00",
    "2025-06-01 00:00:00",
    "2025-06-01T00:00:00Z\n",
    "2025-06-01",
    "2024-11-03T05:30:00.5Z",
    *_EDGE_CASE_NUMBERS,
)
_HTTP_STATUSES = (None, 200, 200, 200, 201, 202, 204, 302, 400, 404, 409, 429, 500)
_IMMUTABLE_COLUMNS = {
    "src_seq",
    "extract_id",
    "response_seq",
    "reply_seq",
    "stream_name",
    "call_kind",
    "entity",
    "http_method",
    "fetched_at",
    "replied_at",
    "run_id",
}
_NON_NULLABLE_COLUMNS = {
    "product_availability": ("product_number", "warehouse"),
    "reports_order_rows": ("change_date",),
    "entity_snapshots": ("remote_id", "target_id"),
}
_JSON_COLUMNS = ("body", "warehouse_stock", "order_rows", "purchase_rows")


class _Fuzzer:
    def __init__(self, seed):
        self.random = Random(seed)

    def chance(self, probability):
        return self.random.random() < probability

    def odd_json(self):
        choice = self.random.choice
        other_values = [
            None,
            True,
            False,
            [],
            {},
            [{}],
            {"#": ["#", RawJsonNumber("1.50")]},
        ]
        return choice(
            [
                choice(_EDGE_CASE_STRINGS),
                RawJsonNumber(choice(_EDGE_CASE_NUMBERS)),
                choice(other_values),
            ]
        )

    def json_value(self, value):
        if self.chance(0.03):
            return self.odd_json()
        if isinstance(value, dict):
            return {
                k: self.json_value(v) for k, v in value.items() if not self.chance(0.02)
            }
        if not isinstance(value, list):
            return value
        with_duplicates = value + [element for element in value if self.chance(0.1)]
        elements = [self.json_value(element) for element in with_duplicates]
        if self.chance(0.15):
            elements.insert(self.random.randint(0, len(elements)), self.odd_json())
        return elements

    def json_text(self, text):
        if load(text) is InvalidJson:
            return text
        text = dump(self.json_value(load(text)))
        variants = [
            f"\n {text}\r\n",
            text.replace('{"products":', '{"products":1,"products":'),
            text.replace(',"', ' ,\t"'),
        ]
        if self.chance(0.04):
            variants = [
                text[:-1],
                text + "]",
                text + text,
                text.replace('"', "'"),
                f"{text} x",
            ]
            variants += [
                f'{text},"x":1',
                f'{text},"paginationInfo":{{}}',
                f"{text},{text}",
            ]
        return self.random.choice(variants)

    def cell(self, column, column_values):
        """Return a value sampled from the column, a null, or an edge case of the column's type."""
        choice = self.random.choice
        first_non_null = next(
            (value for value in column_values if value is not None), None
        )
        if column == "http_status":
            return choice(_HTTP_STATUSES)
        if self.chance(0.5) or first_non_null is None:
            return choice([None, *choice([column_values, column_values[:1]])])
        if isinstance(first_non_null, str):
            return choice(_EDGE_CASE_STRINGS)
        if isinstance(first_non_null, Fraction):
            return Fraction(
                choice(["0", "-100", "12", "36", "0.005", "2.5", "999999999999"])
            )
        if isinstance(first_non_null, date):
            return first_non_null + timedelta(days=choice([-400, -1, 1]))
        return (
            not first_non_null
            if isinstance(first_non_null, bool)
            else choice([0, 1, 2, 60, first_non_null + 1])
        )

    def table(self, table_name, rows):
        values_by_column = {column: [row[column] for row in rows] for column in rows[0]}
        fuzzed_rows = [dict(row) for row in rows]
        for row in fuzzed_rows:
            for column in (
                column
                for column in values_by_column
                if column not in _IMMUTABLE_COLUMNS
            ):
                if column in _JSON_COLUMNS:
                    row[column] = self.json_text(row[column])
                elif self.chance(0.06):
                    value = self.cell(column, values_by_column[column])
                    if value is not None or column not in _NON_NULLABLE_COLUMNS.get(
                        table_name, ()
                    ):
                        row[column] = value
        return fuzzed_rows

    def staged(self, table_name, rows):
        """Fuzz a staging table, replaying records across extracts and adding exact duplicates."""
        rows = distinct(rows)
        extract_ids = sorted({row["extract_id"] for row in rows})
        replayed_rows = [
            row | {"src_seq": seq, "extract_id": self.random.choice(extract_ids)}
            for seq, row in enumerate(self.random.choices(rows, k=len(rows)))
        ]
        fuzzed_rows = self.table(table_name, rows + replayed_rows)
        return fuzzed_rows + self.random.sample(fuzzed_rows, len(fuzzed_rows) // 10)

    def log(self, table_name, rows):
        """Fuzz a response log, adding an extra response to some calls to simulate retries."""
        seq_column = next(iter(rows[0]))
        retries = enumerate(
            self.random.sample(rows, len(rows) // 4),
            max(r[seq_column] for r in rows) + 1,
        )
        return self.table(
            table_name, rows + [row | {seq_column: seq} for seq, row in retries]
        )


def fuzz_tables(tables, seed):
    """Return randomly mutated tables. Only sequence numbers and snapshot keys stay unique."""
    fuzzer, fuzzed_tables = _Fuzzer(seed), {}
    for name, rows in tables.items():
        if name in STREAM_KEYS:
            fuzzed_tables[name] = fuzzer.staged(name, rows)
        elif "body" in rows[0]:
            fuzzed_tables[name] = fuzzer.log(name, rows)
        else:
            fuzzed_tables[name] = fuzzer.table(name, rows)
        fuzzer.random.shuffle(fuzzed_tables[name])
    snapshots_by_key = {
        (row["entity"], row["remote_id"]): row
        for row in fuzzed_tables["entity_snapshots"]
    }
    return fuzzed_tables | {"entity_snapshots": list(snapshots_by_key.values())}
