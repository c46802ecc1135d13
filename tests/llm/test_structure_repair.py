import hashlib
import heapq
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from inkwell.llm.structure_repair import END, SYMBOLS, TURN_OF, audit_structure, edits, node_before

SOUND = re.compile(r"(s?(ua)+)?")
OPENING = re.compile(r"(s?(ua)*u?)?")


def cheapest(turns):
    """Cost, letters and lines of the best repair of (role, text, fault), by trying edits in
    the order of their cost and letters."""
    waiting, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, roles, lines = heapq.heappop(waiting)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, letters, lines
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        new = [(3, "I", at, role, f"{role}:") for role in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            new.append((4, "D", at + 1, "", None))
            if fault in ("none", "truncated"):
                left = 3 * (fault == "truncated")
                new += [(left, "K", at + 1, role, f"{role}:{text}"), *((3 + left, "R", at + 1, r, f"{r}:{text}") for r in ("user", "assistant"))]
        for price, letter, then, role, line in new:
            if OPENING.fullmatch(roles + role[:1]):
                heapq.heappush(waiting, (cost + price, letters + letter, then, roles + role[:1], lines + (line,) * (line is not None)))


@settings(deadline=None)
@given(st.text(SYMBOLS, max_size=9))
def test_edits_are_the_cheapest_and_first_by_letter(signature):
    nodes = [END]
    for symbol in reversed(signature):
        nodes.append(node_before(symbol, nodes[-1]))
    cost, letters, lines = cheapest([(role, "", fault) for role, fault in map(TURN_OF.get, signature)])
    assert (nodes[-1][0][0], edits(signature, nodes)[0]) == (cost, letters)
    assert len(edits(signature, nodes)[1]) == len(lines)


def test_audit_of_odd_conversations(spark):
    # Turns made up for the test, with missing, repeated and faulty ones.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Good day!"),
            (2, None, None, None), (2, 3, "user", "No end"), (2, 3, "user", "No end"),
            (None, 1, "assistant", "Yes."), (3, 5, "", "No role."), (4, 1, "user", " \t\n")]
    long = [(5, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(9000)]
    turns = spark.createDataFrame(rows + long, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as audit", "1 as position")
    found = {r.conv_id: tuple(r)[1:-1] for r in audit_structure(turns).collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in audit_structure(turns.repartition(5)).collect()}
    assert found == {1: (2, 0, 0, 0, 0, 0, "KKK"), 2: (0, 1, 1, 1, 2, 12, "DDD"),
                     None: (0, 0, 0, 0, 0, 3, "IK"), 3: (0, 0, 0, 0, 0, 4, "D"), 4: (0, 1, 0, 0, 0, 4, "D"),
                     5: (0, 0, 0, 0, 0, 0, "K" * 9000)}
    lines = {1: "system:Be kind.\nuser:Hello?\nassistant:Good day!", 2: "", None: "user:\nassistant:Yes.", 3: "", 4: "",
             5: "\n".join(f"{r}:{t}" for _, _, r, t in long)}
    assert digests == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in lines.items()}
    assert audit_structure(turns.limit(0)).count() == 0
