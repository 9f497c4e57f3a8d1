"""Plain-Python statements of sequential change semantics, used as test oracles."""

from __future__ import annotations

VALUE_COLS = ("first_name", "last_name", "email", "gpa", "dept_id", "status")


def replay(students: list[dict], changes: list[dict], max_drop: float = 1.5):
    """Apply changes one at a time in (batch_id, change_id) order."""
    table = {s["student_id"]: dict(s, updated_at=None) for s in students}
    audit, rejected = [], []
    for c in sorted(changes, key=lambda c: (c["batch_id"], c["change_id"])):
        k, op, cur = c["student_id"], c["op"], table.get(c["student_id"])
        reason = None
        if op == "insert":
            reason = "key_exists" if cur else ("email_missing" if c["email"] is None else None)
        elif op == "update":
            if not cur:
                reason = "key_missing"
            elif c["email"] is None:
                reason = "email_missing"
            elif c["gpa"] is not None and not 0 <= c["gpa"] <= 4:
                reason = "gpa_out_of_range"
            elif c["gpa"] is not None and cur["gpa"] is not None and cur["gpa"] - c["gpa"] > max_drop:
                reason = "gpa_drop_too_large"
        elif op == "delete":
            reason = None if cur else "key_missing"
        else:
            reason = "unknown_op"
        if reason:
            rejected.append((c["change_id"], reason))
            continue
        old = {v: cur[v] for v in VALUE_COLS} if cur else None
        if op == "insert":
            table[k] = {"student_id": k, "birth_date": None, **{v: c[v] for v in VALUE_COLS}}
        elif op == "update":
            cur.update({v: c[v] for v in VALUE_COLS})
        else:
            del table[k]
        if k in table:
            table[k]["updated_at"] = c["changed_at"]
        audit.append((c["change_id"], op.upper(), old, {v: table[k][v] for v in VALUE_COLS} if k in table else None))
    return table, audit, rejected


def write_through(students: list[dict], changes: list[dict]) -> dict:
    """Apply view-shaped changes (full_name, gpa) one at a time in change order."""
    table = {s["student_id"]: dict(s) for s in students}
    for c in sorted(changes, key=lambda c: c["change_id"]):
        k, op = c["student_id"], c["op"]
        name = None if c["first_name"] is None or c["last_name"] is None else c["first_name"] + " " + c["last_name"]
        if op == "insert" and k not in table and name is not None:
            first, _, last = name.partition(" ")
            table[k] = {"student_id": k, "first_name": first, "last_name": last if " " in name else None,
                        "email": None, "birth_date": None, "gpa": c["gpa"], "dept_id": None, "status": None}
        elif op == "update" and k in table:
            table[k]["gpa"] = c["gpa"]
            if name is not None:
                first, _, last = name.partition(" ")
                table[k]["first_name"], table[k]["last_name"] = first, (last if " " in name else None)
        elif op == "delete" and k in table:
            del table[k]
    return table
