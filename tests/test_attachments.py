"""Attachment types on made-up URLs."""

from __future__ import annotations

from chatlens.operators.attachments import attachment_types

from conftest import rows


def test_extensions_are_counted_per_url_and_message(spark):
    urls = ["https://h.example/a.b/Photo.v2.PNG?x=1.jpg https://h.example/1.png", "https://h.example/a.b/notes  https://h.example",
            " ", None, "https://h.example/x.png#a/b.gif", "x/y.tar.GZ https://h.example/end."]
    messages = spark.createDataFrame([("a", u) for u in urls], "archive_id string, attachments string")
    assert rows(attachment_types(messages, ["archive_id"])) == [("a", "", 3, 2), ("a", "gz", 1, 1), ("a", "png", 3, 2)]
