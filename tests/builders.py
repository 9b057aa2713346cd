"""Small input tables built by the tests: one month, chosen pool sizes per employee.

All codes, amounts and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
from decimal import Decimal

from caseaudit.sources import schemas

DAY = _dt.date(2019, 9, 10)
TS = _dt.datetime(2019, 9, 12, 8, 0)
TYPES = ["life", "health", "accident"]


class TableBuilder:
    def __init__(self):
        self.rows = {name: [] for name in schemas.INPUTS}
        self._id = 0

    def next_id(self) -> int:
        self._id += 1
        return self._id

    def employee(self, key: str, role: str = "regular") -> None:
        self.rows["staff"].append(
            (self.next_id(), key, "CLAIMS" if role == "regular" else "MEDICAL", role, True, None, _dt.date(2010, 1, 1), None)
        )

    def _case(self, i: int):
        return ("LIFE", f"K/2019/{i:09d}", f"C{i}", "individual", "product", TYPES[i % len(TYPES)], "open")

    def payment(self, registrar: str, approver: str, payout: str, status: str = "PAID", component_status: str = "PAIDOUT", day=DAY) -> None:
        i = self.next_id()
        bl, claim_no, contract_no, ctype, atype, claim_type, cstatus = self._case(i)
        self.rows["payments"].append(
            (i, i, day, day.year * 100 + day.month, bl, claim_no, contract_no, ctype, atype, claim_type, cstatus,
             component_status, status, Decimal("10.00"), Decimal(payout), registrar, "D1", registrar, approver, TS)
        )

    def refusal(self, registrar: str, day=DAY) -> None:
        i = self.next_id()
        bl, claim_no, contract_no, ctype, atype, claim_type, cstatus = self._case(i)
        self.rows["dashboard"].append(
            (i, day, day.year * 100 + day.month, bl, claim_no, contract_no, ctype, atype, claim_type, cstatus,
             "REFUSED", registrar, "D1", TS)
        )

    def opinion(self, author: str, registrar: str = "Z1", day=DAY) -> None:
        i = self.next_id()
        bl, claim_no, contract_no, ctype, atype, claim_type, cstatus = self._case(i)
        self.rows["claims"].append((i, claim_no, bl, claim_type, cstatus, day, TS))
        self.rows["contracts"].append((i, i, contract_no, ctype, atype, day))
        self.rows["components"].append((i, i, "benefit", registrar, TS, "OPEN"))
        self.rows["dashboard"].append(
            (i, day, day.year * 100 + day.month, bl, claim_no, contract_no, ctype, atype, claim_type, cstatus,
             "OPEN", registrar, "D1", TS)
        )
        self.rows["medical_decisions"].append((self.next_id(), i, day, author, "true", None))

    def pools(self, key: str, role: str, f: int, r: int, s: int, a: int, m: int) -> None:
        self.employee(key, role)
        for _ in range(f):
            self.payment(key, key, "100.00")
        for _ in range(r):
            self.refusal(key)
        for _ in range(s):
            self.payment(key, "X9", "20000.00")
        for _ in range(a):
            self.payment("X8", key, "20000.00")
        for _ in range(m):
            self.opinion(key)

    def write(self, spark) -> str:
        folder = tempfile.mkdtemp(prefix="caseaudit-tables-")
        for name, schema in schemas.INPUTS.items():
            spark.createDataFrame(self.rows[name], schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
        return folder
