"""Replies against a brute-force version. All messages are made up for the tests."""

import random

from thorax.llm import replies


def linked(spark, mail):
    return replies.link_replies(spark.createDataFrame(mail, "message_id bigint, text string")).collect()


def test_the_most_distinctive_passage_decides(spark):
    mail = [(1, "Morning.\n\nThanks."), (2, "Well.\n\nThanks."), (3, "Hi all,\n\nwe sail at nine.\n\nThanks."), (4, "Oh.\n\nThanks."),
            (5, "Fine.\n> Hi all,\n>\n> Thanks.")]
    assert {r.message_id: r.parent_id for r in linked(spark, mail)}[5] == 3


def test_only_lines_before_a_quotation_announce_it(spark):
    mail = [(1, "As Plato wrote:\nknow thyself."), (2, "Yes.\nAnn wrote:\n\n> As Plato wrote:\n> know thyself."), (3, "Bob wrote:")]
    rows = {r.message_id: r for r in linked(spark, mail)}
    assert rows[1].text == mail[0][1] and rows[3].text == "Bob wrote:"
    assert rows[2].text.strip() == "Yes." and rows[2].parent_id == 1


def test_repeated_and_missing_ids(spark):
    mail = [(1, "Who is in?"), (1, "Who is in?"), (2, "Me.\n> Who is in?"), (2, "Me.\n> Who is in?"), (2, "Another text"),
            (None, "Late.\n> Me."), (None, None), (3, "No.\n> Late."), (4, "word " * 200_000 + "\n> Who is in?")]
    rows = sorted(((r.message_id or 0, r.thread_id or 0, r.parent_id or 0, r.depth) for r in linked(spark, mail)))
    assert rows == [(0, 0, 0, 0), (0, 1, 2, 2), (1, 1, 0, 0), (1, 1, 0, 0), (2, 1, 1, 1), (2, 1, 1, 1), (2, 2, 0, 0),
                    (3, 3, 0, 0), (4, 1, 1, 1)]
    assert linked(spark, []) == []


def brute_parents(said, quoted):
    """Parents of messages 0 to n - 1; ``said`` and ``quoted`` list their paragraphs of one line."""
    parents = {}
    for i, wanted in enumerate(quoted):
        whole = [j for j in range(i) if wanted and said[j] == wanted]
        # The reply quotes one level only, so a message that quotes nothing fits better.
        whole.sort(key=lambda j: (bool(quoted[j]), j))
        holders = {p: [j for j in range(len(said)) if p in said[j]] for p in wanted}
        known = {p: h for p, h in holders.items() if h and h[0] < i}
        if whole or not known:
            parents[i] = whole[0] if whole else None
            continue
        fewest = min(map(len, known.values()))
        tried = {j for h in known.values() if len(h) == fewest for j in h}
        # Messages sent later are no parents, though they count as holders.
        parents[i] = max(((sum(p in said[j] for p in known), j) for j in tried if j < i))[1]
    return parents


def test_partial_quotations_agree_with_brute_force(spark):
    rng = random.Random(4)
    said, quoted, mail = [], [], []
    for i in range(400):
        said.append([f"line {min(rng.randrange(200), rng.randrange(200))}" for _ in range(rng.randrange(1, 5))])
        sources = [p for j in rng.sample(range(i), min(i, rng.randrange(3))) for p in said[j]]
        quoted.append(rng.sample(sources, rng.randrange(len(sources) + 1)))
        mail.append((i, "\n\n".join(said[i] + ["\n>\n".join(f"> {p}" for p in quoted[i])])))
    assert {r.message_id: r.parent_id for r in linked(spark, mail)} == brute_parents(said, quoted)
