"""Small tables dense with edge cases: hot keys, ties, nulls, duplicates, extreme ids and malformed lines.

All rows, addresses and corrupted lines are synthetic. Events span midnight in the shop's time zone.
"""

import random
from collections.abc import Callable, Iterator
from pathlib import Path

from storepulse.sources import tables
from storepulse.sources.tables import Table
from tests.support import START_S, timestamp_at, write_parquet

# With ``stragglers=False``, events arrive at most this many seconds out of order.
MAX_DISORDER_S = 4

_START_OFFSET_S = 15 * 3600
_EDGE_CASE_IDS = (-(2**63), 2**63 - 1, -7, 0)
_MALFORMED_LINES = (None, "", ",", " ", "# rotated", "1,2", "١,٢,٣,٤,٥")
_INVALID_TIMESTAMPS = (
    "30/02/2024:00:00:00",
    "1/01/2024:00:00:00",
    "01/01/2024:24:00:00",
    "31/12/1969:23:59:59",
)
_URLS = (
    "/",
    "/",
    "/a",
    "/b",
    "/a.css",
    "/a.CSS",
    "/a.js?v=1",
    "/a.ico",
    "/é",
    "/\U0001f388",
    "/～",
    "",
    None,
)


def generate_edge_case_tables(
    stragglers: bool, seed: int = 7
) -> dict[Table, list[tuple]]:
    """Return each table's rows in arrival order. With ``stragglers``, some events are minutes to decades late."""
    return _RowGenerator(random.Random(seed), stragglers).tables()


def write_tables(rows_by_table: dict[Table, list[tuple]], output_dir: Path) -> str:
    """Write each table as two Parquet files that do not preserve arrival order."""
    for table, rows in rows_by_table.items():
        for part in range(2):
            write_parquet(
                Path(table.path(output_dir), f"{part}.parquet"),
                table.schema,
                rows[part::2][::-1],
            )
    return str(output_dir)


class _RowGenerator:
    def __init__(self, rng: random.Random, stragglers: bool) -> None:
        self.dice, self.stragglers = rng, stragglers

    def tables(self) -> dict[Table, list[tuple]]:
        orders, receipts = self.books()
        events = {
            tables.SHOP_EVENTS: self.behavior(),
            tables.WEB_REQUESTS: self.requests(),
            tables.PROMO_EVENTS: self.promotions(),
            tables.AD_CLICK_EVENTS: self.clicks(),
            tables.LOGIN_ATTEMPTS: self.logins(),
            tables.ORDER_EVENTS: orders,
            tables.PAY_RECEIPTS: receipts,
        }
        rows_by_table = {
            table: self.arrivals(map(self.with_nulls, rows))
            for table, rows in events.items()
        }
        rows_by_table[tables.LOG_LINES] = self.arrivals(self.lines())
        rows_by_table[tables.BEHAVIOR_TOPIC] = self.messages()
        rows_by_table[tables.FRAUD_REVIEWS] = [
            (user, user % 3 == 1, self.pick("train", "test")) for user in range(20)
        ]
        return rows_by_table

    def pick(self, *choices):
        return self.dice.choice(choices)

    def key(self, cardinality: int) -> int:
        """Return a random id from a skewed distribution in which 1 is the hot key."""
        return self.dice.choices(
            [1, self.dice.randrange(cardinality), self.pick(*_EDGE_CASE_IDS)],
            weights=[4, 5, 1],
        )[0]

    def events(
        self,
        count: int,
        time_steps: tuple[float, ...],
        make_fields: Callable[[], tuple],
    ) -> list[tuple]:
        rows, now = [], _START_OFFSET_S
        for _ in range(count):
            now += self.pick(*time_steps)
            lag = self.pick(0, 0, 0, 0, 0, 1, 2, 3, MAX_DISORDER_S)
            if self.stragglers and self.dice.random() < 0.05:
                lag = self.pick(
                    59,
                    61,
                    300,
                    655,
                    661,
                    900,
                    4000,
                    90_000,
                    START_S + now,
                    START_S + now + 1,
                )
            rows += [(*make_fields(), now - lag)] * self.pick(*[1] * 15, 2)
        return rows

    def behavior(self) -> list[tuple]:
        def make_fields():
            ids = self.key(30), self.key(12), self.key(3)
            return *ids, self.pick(*["pv"] * 7, "buy", "buy", "cart", "PV", "pv ", "")

        return self.events(400, (*[0, 1, 60] * 8, 299, 300, 900, 1800), make_fields)

    def requests(self) -> list[tuple]:
        def make_fields():
            return (
                f"192.0.2.{self.key(5) % 256}",
                "-",
                self.pick(*["GET"] * 6, "get", "POST"),
                self.pick(*_URLS),
            )

        return self.events(250, (0, 0, 1, 4, 5, 20), make_fields)

    def promotions(self) -> list[tuple]:
        def make_fields():
            behavior = self.pick(
                "CLICK", "CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL", "uninstall"
            )
            return self.key(8), behavior, self.pick("mail", "mail", "Mail ", None)

        return self.events(300, (0, 0, 0.001, 4.999, 5, 90), make_fields)

    def clicks(self) -> list[tuple]:
        def make_fields():
            user, ad = self.pick(
                (1, 1), (1, 1), (1, 1), (2, 1), (self.key(9), self.key(9))
            )
            return (
                user,
                ad,
                self.pick("north", "north", "North", "sørlund", ""),
                self.pick("alder", ""),
            )

        return self.events(650, (0, 1, 15), make_fields)

    def logins(self) -> list[tuple]:
        def make_fields():
            user = self.pick(1, 2, 3, self.key(30))
            address = (
                self.pick("192.0.2.1", "", f"198.51.100.{user % 4}")
                if user != 3
                else "203.0.113.3"
            )
            return user, address, self.pick(*["fail"] * 8, "success", "FAIL", "")

        return self.events(500, (*[0] * 12, 1, 1, 1, 2, 3, 100), make_fields)

    def books(self) -> tuple[list[tuple], list[tuple]]:
        """Generate order events and receipts on a shared timeline so they are close enough in time to match."""
        orders, receipts = [], []
        for index, (offset_s,) in enumerate(
            self.events(700, (*[0, 0, 1, 3, 5] * 4, 6, 897), tuple)
        ):
            order_id = self.pick(1, 10 + index // 12, 10 + index // 12, 9 + index // 12)
            transaction_id = self.pick(
                "0", "0", "0", f"t{order_id}", f"t{order_id}", f"T{order_id}", " ", ""
            )
            if self.dice.random() < 0.6:
                orders.append(
                    (
                        order_id,
                        self.pick("create", "create", "pay", "pay", "pay", "PAY"),
                        transaction_id,
                        offset_s,
                    )
                )
            else:
                receipts.append(
                    (transaction_id, self.pick("card", "Card", ""), offset_s)
                )
        return orders, receipts

    def lines(self) -> list[tuple]:
        orders, receipts = self.books()
        csv_logs = {
            "behavior": self.behavior(),
            "ad_click": self.clicks(),
            "login": self.logins(),
            "order": orders,
            "receipt": receipts,
        }
        logs = {
            name: list(self.with_junk(map(self.comma_line, rows)))
            for name, rows in csv_logs.items()
        }
        logs["access"] = list(self.with_junk(map(self.access_line, self.requests())))
        logs["heartbeat"] = ["alive"] * 5
        positioned_lines = [
            (index / len(log), name, line)
            for name, log in logs.items()
            for index, line in enumerate(log)
        ]
        return [
            (name, f"{name}-{int(3 * position)}.log", line)
            for position, name, line in sorted(positioned_lines)
        ]

    def comma_line(self, row: tuple) -> str:
        *fields, offset_s = row
        timestamp = self.pick("", "", "", "+0") + str(START_S + offset_s)
        return ",".join([*map(str, fields), timestamp]) + self.pick("", "", ",x")

    def access_line(self, row: tuple) -> str:
        address, user, method, url, offset_s = row
        timestamp = self.pick(
            *[timestamp_at(offset_s).strftime("%d/%m/%Y:%H:%M:%S")] * 60,
            *_INVALID_TIMESTAMPS,
        )
        return f"{address} {user} - {timestamp} +0800 {method} {url or ''}"

    def with_junk(self, lines: Iterator[str]) -> Iterator[str | None]:
        for line in lines:
            yield line
            if self.dice.random() < 0.08:
                corrupted = (
                    f" {line}",
                    f'"{line}"',
                    f"{line}.0",
                    f"{line}\n",
                    f"{2**63}{line}",
                    f"\N{BOM}{line}",
                )
                yield self.pick(*_MALFORMED_LINES, *corrupted)

    def messages(self) -> list[tuple]:
        records = []
        for offset, line in enumerate(
            self.with_junk(map(self.comma_line, self.behavior()))
        ):
            value = (
                line
                if line is None
                else line.encode() + self.pick(*[b""] * 20, b",\xff")
            )
            records.append((offset // 2, offset % 2, None, value, offset))
            if self.dice.random() < 0.2:
                records.append(self.pick(*records))
        return records

    def with_nulls(self, row: tuple) -> tuple:
        return tuple(None if self.dice.random() < 0.02 else value for value in row)

    def arrivals(self, rows) -> list[tuple]:
        """Prefix each row with an increasing ``seq`` that starts negative and has large gaps."""
        seq, numbered_rows = -(2**40), []
        for row in rows:
            seq += self.pick(1, 1, 2, 2**36)
            numbered_rows.append((seq, *row))
        return numbered_rows
