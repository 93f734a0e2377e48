"""Small ERP tables built row by row for tests. Every value is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mfgplan.sources.erp import JOB_HEAD, JOB_MTL, PART_QTY, PO_DETAIL, PO_REL, SUPPLIER_OFFER, erp_from_frames


def d(text: str | None) -> dt.date | None:
    """A 2024 date from 'MM-DD', or a full ISO date."""
    if text is None:
        return None
    return dt.date.fromisoformat(text if len(text) > 5 else f"2024-{text}")


def q(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def job(num, part="ASM-01", rev="A", prod=10, done=0, due="03-10", company="C1", job_type="MFG", closed=False,
        released=True, held=False, created="01-02", completed=None):
    return (company, num, part, rev, job_type, closed, released, held, q(prod), q(done), d(created), d(due),
            d(completed))


def mtl(num, seq, part, required, issued=0, shipped=0, req_date=None, cost=1, company="C1"):
    return (company, num, seq, part, q(required), q(issued), q(shipped), d(req_date), q(cost))


def stock(part, qty, bin_num="A-01", company="C1", warehouse="MAIN"):
    return (company, part, warehouse, bin_num, q(qty))


def po_line(po, line, part, open_line=True, vendor=20001, company="C1"):
    return (company, po, line, part, vendor, q(100), q(1), open_line)


def po_rel(po, line, rel, qty, promise, open_rel=True, company="C1", due=None):
    return (company, po, line, rel, q(qty), d(due or promise), d(promise), open_rel)


def offer(part, vendor, cost, reject, lead):
    return (part, vendor, q(cost), reject, lead)


def make_erp(spark, jobs=(), lines=(), stocks=(), po_lines=(), po_rels=(), offers=()):
    return erp_from_frames(
        spark.createDataFrame(list(jobs), JOB_HEAD), spark.createDataFrame(list(lines), JOB_MTL),
        spark.createDataFrame(list(stocks), PART_QTY), spark.createDataFrame(list(po_lines), PO_DETAIL),
        spark.createDataFrame(list(po_rels), PO_REL), spark.createDataFrame(list(offers), SUPPLIER_OFFER))


def shop_case(spark, extra_jobs=(), extra_lines=(), extra_stock=()):
    """Three jobs making ASM-01: J1 and J2 open, J3 closed; bolts, gears and seals as components.

    Stock: bolts 20 + 10 in two bins, gears 10. One open bolt PO line with releases of 25 (03-01) and
    40 (03-15); one open gear PO line with two releases of 5 on 03-02.
    """
    jobs = [job("J1", prod=10, done=4, due="03-10"), job("J2", prod=5, done=0, due="03-20"),
            job("J3", prod=5, done=0, due="03-10", closed=True), *extra_jobs]
    lines = [mtl("J1", 10, "BOLT-01", 100, issued=10), mtl("J1", 20, "GEAR-01", 50, req_date="03-05"),
             mtl("J1", 30, "SEAL-01", 8), mtl("J2", 10, "BOLT-01", 40), mtl("J3", 10, "SEAL-01", 3), *extra_lines]
    stocks = [stock("BOLT-01", 20, "A-01"), stock("BOLT-01", 10, "A-02"), stock("GEAR-01", 10), *extra_stock]
    lines_po = [po_line(1, 1, "BOLT-01"), po_line(2, 1, "GEAR-01")]
    rels = [po_rel(1, 1, 1, 25, "03-01"), po_rel(1, 1, 2, 40, "03-15"), po_rel(2, 1, 1, 5, "03-02"),
            po_rel(2, 1, 2, 5, "03-02")]
    return make_erp(spark, jobs, lines, stocks, lines_po, rels)
