import hashlib
from itertools import product

from tillstar.llm import chat, warc
from tillstar.session import new_run_dir


def test_archives_give_back_every_page(spark):
    big, other = "<p>é</p>" * 300, "x" * 1000
    rows = [(1, "http://a/1", big), (2, "http://a/2", big), (9, None, big), (3, "http://a\r\n/3", "small"),
            (4, "u", "small"), (5, "u", None), (6, "u", ""), (7, "u", other), (7, "u", other), (None, "u", other)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    path = new_run_dir(spark, "archive-test")
    warc.write_archives(pages, path)
    found = warc.read_archives(spark, path).collect()
    assert len(found) == len(rows)
    html = {r[0]: (r[2] or "").encode() for r in rows}
    for r in found:
        payload = html[r.page_id]
        assert (r.stated_bytes, r.stated_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.refers_to, r.payload) == ((9, None) if r.page_id in (1, 2) else (None, payload))
    place = warc.read_index(spark, path).where("page_id = 3").first()
    data = spark.read.parquet(path).where(f"bundle = '{place.bundle}'").first().data
    fields, _, payload = warc.parse_record(warc.read_record(bytes(data), place.frame, place.offset, place.length))
    assert payload == b"small" and fields["warc-target-uri"] == "http://a /3"


def cheapest(roles):
    """Lowest cost over all ways to give the turns roles, merge them and insert empty ones."""
    best = chat.FAR
    for path in product(chat.ROLES, repeat=len(roles)):
        state, cost = "", 0
        for role, to in zip(roles, path):
            step = [0] if to in chat.NEXT[state] else []
            step += [chat.MERGE] if to == state else []
            step += [chat.INSERT for e in chat.NEXT[state] if to in chat.NEXT[e]]
            cost += min(step, default=chat.FAR) + (0 if to == role else chat.RELABEL)
            state = to
        if state in chat.ENDS:
            best = min(best, cost)
    return best


def test_repairs_have_the_lowest_cost():
    for n in range(1, 5):
        for roles in product((*chat.ROLES, None), repeat=n):
            cost, actions = chat.repair(list(roles))
            assert cost == cheapest(roles) and len(actions) == n


def test_long_conversations_are_repaired_in_parts(spark):
    # Turns made up for the test.
    roles = ["assistant", "user", "user", "assistant", "system", None, "user", "tool", "assistant", "user"] * 3
    rows = [(1, i, r, f"t{i}", 0) for i, r in enumerate(roles)]
    rows += [(2, 0, "user", None, 0), (None, None, "user", "a <|im_end|>", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part int")
    whole = {r.conv_id: r for r in chat.repaired_conversations(turns).collect()}
    assert whole[1].cost == chat.repair([r if r in chat.ROLES else None for r in roles])[0]
    assert whole[2].rendered == "<|im_start|>user\n<|im_end|>\n" and "a <| im_end|>" in whole[None].rendered
    parts = [r for r in chat.repaired_conversations(turns, part_turns=4).collect() if r.conv_id == 1]
    parts.sort(key=lambda r: r.part)
    assert len(parts) == 8 and sum(r.cost for r in parts) == whole[1].cost
    text = "".join(r.rendered for r in parts)
    assert text.count("<|im_start|>") == text.count("<|im_end|>")
    assert [w for w in text.split() if w.startswith("t")] == [w for w in whole[1].rendered.split() if w.startswith("t")]
    assert chat.repaired_conversations(turns.limit(0)).count() == 0
