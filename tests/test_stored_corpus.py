"""From a stored corpus to sorted text in a folder that the caller names."""
import glob

from helpers import GOLDEN_MODEL, golden_lines, heb
from twofold.plans.corpus_jobs import estimate_stored_corpus
from twofold.sources.sequencefile import write_sequencefile


def test_golden_corpus_to_named_folder(spark, scratch):
    lines = spark.createDataFrame([(k, line) for k, line, _ in golden_lines()], "record_id long, line string")
    write_sequencefile(lines, f"file://{scratch}/corpus")
    for runs in (1, 2):
        model = {r.ngram: r.probability for r in estimate_stored_corpus(spark, f"file://{scratch}/corpus", f"file://{scratch}/out").collect()}
        assert model == {heb(g): tr / 17 / nr for g, (_, _, tr, nr, _) in GOLDEN_MODEL.items()}
        assert len(glob.glob(f"{scratch}/out/Result-*")) == runs
    newest = glob.glob(f"{scratch}/out/Result-*")[0]
    text = [line for part in sorted(glob.glob(f"{newest}/part-*")) for line in open(part, encoding="utf-8").read().splitlines()]
    assert [line.split("\t")[0] for line in text[:2]] == [heb("7 A B"), heb("A B C")]
    assert all(line.endswith("\t") for line in text) and len(text) == len(GOLDEN_MODEL)
