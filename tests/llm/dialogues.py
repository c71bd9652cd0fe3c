"""A reference implementation of conversation repair, using best-first search over full edit scripts."""

import hashlib
import heapq
import re
from collections import defaultdict


def find_violations(turns):
    for index, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        yield (
            "b"
            if not non_whitespace
            else (
                "d"
                if (role, text) in turns[:index]
                else "t" if non_whitespace[-1] not in ".!?" else "-"
            )
        )


def find_min_cost_repair(turns):
    """Return the cost, edit script and repaired turns for the minimum-cost repair of `(role, text)` turns."""
    violations = list(find_violations(turns))
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, edit_script, index, repaired = heapq.heappop(queue)
        role_initials = "".join(role[:1] or " " for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (index, role_initials[-1:]) in visited
        ):
            continue
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, repaired
        visited.add((index, role_initials[-1:]))
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            edits.append((4, "D", 1, []))
            if violations[index] in "t-":
                penalty = 3 * (violations[index] == "t")
                edits.append((penalty, "K", 1, [turns[index]]))
                edits += [
                    (3 + penalty, "R", 1, [(role, turns[index][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, opcode, n_consumed, new_turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + opcode,
                    index + n_consumed,
                    (*repaired, *new_turns),
                ),
            )


def build_expected_report(rows):
    """Build one expected report row per conversation from `(conv_id, turn, role, text)` rows."""
    conversations, report = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            turn for has_number, turn, *_ in conv_rows if has_number
        }
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violations = list(find_violations(turns))
        n_invalid_transitions = sum(
            f"{a[0]:1.1}{b[0]:1.1}" not in ("su", "ua", "au")
            for a, b in zip(turns, turns[1:])
        )
        cost, edit_script, repaired = find_min_cost_repair(turns)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        report.append(
            (
                conv_id,
                n_gaps if n_gaps < 2**63 else None,
                *map(violations.count, "bdt"),
                n_invalid_transitions,
                cost,
                edit_script,
                digest,
            )
        )
    return report
