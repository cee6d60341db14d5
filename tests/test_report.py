"""Labels, previews and report lines at their boundaries."""

import numpy as np

from textpulse.functions.report import label_sentiment, report_line
from textpulse.functions.text import preview_text
from textpulse.operators.records import fill_defaults


def test_label_boundaries(spark):
    scores = [0.05, -0.05, 0.0, 0.0501, 1.0, -0.0501, -1.0, float(np.float32(0.05))]
    df = spark.createDataFrame([(float(np.float32(s)),) for s in scores], "s float")
    got = [r.l for r in df.select(label_sentiment("s").alias("l")).collect()]
    assert got == ["neutral", "neutral", "neutral", "positive", "positive", "negative", "negative", "neutral"]


def test_preview_lengths(spark):
    t50, t51 = "x" * 50, "y" * 51
    df = spark.createDataFrame([(t50,), (t51,), (None,), ("😀" * 51,), ("a\nb",)], "t string")
    got = [r.p for r in df.select(preview_text("t").alias("p")).collect()]
    assert got == [t50, "y" * 50 + "...", "", "😀" * 50 + "...", "a\nb"]


def test_report_layout(spark):
    rows = [(0.4588, "user_8", "the service is good"), (-0.5423, "user_46", "the service is bad"), (0.0, None, None),
            (0.1, "a_user_name_of_21_chr", "t"), (0.2, "", "t")]
    df = fill_defaults(spark.createDataFrame(rows, "sentiment_score float, user string, text string"))
    line = report_line(label_sentiment("sentiment_score"), "sentiment_score", "user", preview_text("text"))
    got = [r.line for r in df.select(line.alias("line")).collect()]
    assert got == [
        "🟢 POSITIVO | Score:  0.4588 | User: user_8          | the service is good",
        "🔴 NEGATIVO | Score: -0.5423 | User: user_46         | the service is bad",
        "⚪ NEUTRO   | Score:  0.0000 | User: unknown         | ",
        "🟢 POSITIVO | Score:  0.1000 | User: a_user_name_of_21_chr | t",
        "🟢 POSITIVO | Score:  0.2000 | User:                 | t",
    ]
