"""Conversations rebuilt from quotes; all messages here are made up for the tests."""

from __future__ import annotations

from tabclass.llm.quotation import rebuild_conversations


def parents(spark, texts):
    messages = spark.createDataFrame(list(enumerate(texts)), "message_id long, text string")
    return {r.message_id: r.parent_id for r in rebuild_conversations(messages).collect()}


def test_common_texts_link_within_their_own_conversation(spark):
    texts = [
        "Where is the key?\nRegards",
        "Thanks!\n> Where is the key?\n> Regards",
        "When do we meet?\nRegards",
        "Thanks!\n> When do we meet?\n> Regards",
        "See you.\n> Thanks!\n>> When do we meet?\n>> Regards",
        "Found it.\nOn Monday A wrote:\n> Thanks!\n>> Where is the key?\n>> Regards",
        "At noon?\n> When do we meet?",
        None,
        "> never written",
    ]
    assert parents(spark, texts) == {0: None, 1: 0, 2: None, 3: 2, 4: 3, 5: 1, 6: 2, 7: None, 8: None}
