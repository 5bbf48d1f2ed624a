"""Tests for reply tree traversal and chat formatting round trips. All turns are synthetic."""

import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, sort_rows, random_text
from tests.support import make_df
from tillworks.llm import chat, reply_trees

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_best_branches_match_brute_force_traversal(spark, as_if_large):
    rng, messages, expected = random.Random(2), [], []
    for conv_id in range(6):
        parents = {
            n: rng.randrange(max(n - 5, 0), n) for n in range(1, 1 + 4 * conv_id)
        }
        parents[0] = None
        scores = {n: float(rng.randrange(4)) for n in parents}
        messages += [
            (conv_id, n, parents[n], "user", str(n), scores[n]) for n in parents
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (-mean(scores[n] for n in path), -len(path), path[-1])
        )
        for branch, path in enumerate(paths[:2], start=1):
            expected += [
                (conv_id, branch, depth, "user", str(n)) for depth, n in enumerate(path)
            ]
    assert sort_rows(
        reply_trees.select_best_branches(make_df(spark, messages, MESSAGES_SCHEMA), 2)
    ) == sort_rows(expected)


@pytest.mark.parametrize("crowded", [2, 8])
def test_handles_orphans_cycles_duplicates_and_nulls(spark, monkeypatch, crowded):
    monkeypatch.setattr(reply_trees, "_CROWDED", crowded)
    messages = [
        (1, 5, 99, "user", "orphan", None),
        (1, 6, 5, None, "worse", 1.0),
        (1, 6, 5, None, "better", 2.0),
        (1, 7, 5, "user", "not a number", float("nan")),
        *(
            (2, n, parent, "user", "no root", 9.0)
            for n, parent in [(1, 2), (2, 1), (3, 2), (4, 4)]
        ),
        (None, None, None, "user", None, None),
    ]
    extra_columns = dict.fromkeys(
        ["node", "leaf", "height", "depth", "branch"], F.lit("extra")
    )
    assert sort_rows(
        reply_trees.select_best_branches(
            make_df(spark, messages, MESSAGES_SCHEMA).withColumns(extra_columns)
        )
    ) == [
        (1, 1, 0, "user", "orphan"),
        (1, 1, 1, "", "better"),
        (None, 1, 0, "user", ""),
    ]


def test_missing_and_duplicate_turn_numbers_do_not_break_reply_chains(spark):
    turn_numbers = {1: [3, 4, 5], 2: [0, 2, 7], 3: [0, 0, 2], 4: [None], None: [-1, 0]}
    turns = [
        (c, n, "user", str(i))
        for c, numbers in turn_numbers.items()
        for i, n in enumerate(numbers)
    ]
    result_df = reply_trees.select_best_branches(
        reply_trees.turns_to_reply_trees(make_df(spark, turns, TURNS_SCHEMA))
    )
    assert sort_rows(result_df) == sort_rows(
        [(c, 1, int(text), role, text) for c, _, role, text in turns]
    )


def test_formatting_round_trips_and_loss_spans_cover_only_assistant_turns(spark):
    template = chat.ChatTemplate()
    rng = random.Random(1)
    fragments = [
        *template.controls,
        "<\\/s>",
        "[\\\\SEP]",
        "\\",
        "<",
        "/s>",
        "[",
        "$0",
        "😀",
        "\n",
    ]
    injection_texts = ["".join(rng.choices(fragments, k=6)) for _ in range(200)]
    roles = ["user", "assistant", "assistant", "system", None, "tool</s>"]
    texts = [*injection_texts, *EDGE_CASE_TEXTS, random_text(1, 30_000)]
    turns = [
        (n % 30 or None, n, rng.choice(roles), text) for n, text in enumerate(texts)
    ]
    turns += [turns[1], (1, None, "user", "last"), (2, 2, "assistant", "same turn")]

    trees_df = reply_trees.turns_to_reply_trees(
        make_df(spark, turns, TURNS_SCHEMA).withColumn("rank", F.lit(0))
    )
    result_df = chat.format_reply_trees(trees_df, template).select(
        "conv_id",
        "formatted",
        template.turns(F.col("formatted")),
        template.trained_text(F.col("formatted"), F.col("loss_spans")),
    )
    conversations = result_df.collect()
    assert len(conversations) == 30
    for conv_id, formatted, parsed_turns, trained_text in conversations:
        conv_turns = [
            (n is None, n, role or "", text or "")
            for c, n, role, text in turns
            if c == conv_id
        ]
        expected = [turn[2:] for turn in sorted(conv_turns)]
        assert list(map(tuple, parsed_turns)) == expected
        assert trained_text == "".join(
            text for role, text in expected if role == "assistant"
        )
        assert formatted.count("</s>") == len(expected) and "[INST]" not in formatted


def test_template_rejects_markers_injectable_across_a_boundary():
    with pytest.raises(ValueError, match="control string"):
        chat.ChatTemplate(turn_start="<<s>")
