"""Filter, deduplicate, score, tokenize, pack and shard training data. Every command reads and writes Parquet."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tablehaul.llm.embedding_dedup import deduplicate_embeddings
from tablehaul.llm.jaccard import jaccard_join
from tablehaul.llm.katz import KatzModel, train_katz
from tablehaul.llm.kneser_ney import KneserNeyModel, train_kneser_ney
from tablehaul.llm.line_rules import clean_lines
from tablehaul.llm.packing import TIERS, pack_documents
from tablehaul.llm.quality import QUANTILE, TOLERANCE, judge_quality
from tablehaul.llm.sentence_pieces import decode_pieces, encode_pieces
from tablehaul.llm.sharding import link_exact_duplicates, shard_documents
from tablehaul.llm.support.workspace import save
from tablehaul.llm.toxicity import ToxicityModel, train_toxicity
from tablehaul.llm.url_filter import ALLOW, BLOCK, filter_urls
from tablehaul.session import start_session
from tablehaul.storage import Storage

# A command takes the input table. It returns the rows to write, or nothing if it has saved a model instead.
Command = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status: 0 on success, 1 for a failed job and 2 for wrong arguments."""
    args = _build_parser().parse_args(argv)
    try:
        settings = dict(setting.split("=", 1) for setting in args.conf)
        spark = spark or start_session(f"tablehaul.llm {args.command}", settings)
        if Storage(spark).exists(args.output):
            raise ValueError(f"{args.output} already exists")
        rows = args.run(spark.read.parquet(args.input), args)
        if rows is not None:
            print(f"{args.output}: {save(rows, args.output).count()} rows")
    except (PySparkException, OSError, ValueError) as error:
        print(f"tablehaul.llm {args.command}: {error}", file=sys.stderr)
        return 2 if isinstance(error, ValueError) else 1
    return 0


def _clean_lines(documents: DataFrame, args: Namespace) -> DataFrame:
    """Remove menus, notices and noise from each text, and tell whether enough is left."""
    return clean_lines(documents)


def _train_quality(trusted: DataFrame, args: Namespace) -> None:
    """Save a Kneser-Ney model of trusted documents."""
    train_kneser_ney(trusted, args.order).save(args.output)


def _judge_quality(documents: DataFrame, args: Namespace) -> DataFrame:
    """Judge documents by their perplexity under a saved model, against a threshold for each language."""
    model = KneserNeyModel.load(documents.sparkSession, args.model)
    return judge_quality(
        documents, model, quantile=args.quantile, tolerance=args.tolerance
    )


def _train_toxicity(documents: DataFrame, args: Namespace) -> None:
    """Save a lexicon of abuse, learnt from the documents that have labels."""
    spark = documents.sparkSession
    train_toxicity(documents, spark.read.parquet(args.labels), terms=args.terms).save(
        spark, args.output
    )


def _score_toxicity(documents: DataFrame, args: Namespace) -> DataFrame:
    """Score documents for abuse with a saved lexicon."""
    return ToxicityModel.load(documents.sparkSession, args.model).score(documents)


def _train_katz(documents: DataFrame, args: Namespace) -> None:
    """Save a Katz backoff model of all documents."""
    train_katz(documents, args.order).save(args.output)


def _score_katz(documents: DataFrame, args: Namespace) -> DataFrame:
    """Give each document its log10 probability under a saved Katz model."""
    return KatzModel.load(documents.sparkSession, args.model).score(documents)


def _filter_urls(pages: DataFrame, args: Namespace) -> DataFrame:
    """Allow or block pages by a table of rules."""
    return filter_urls(pages, pages.sparkSession.read.parquet(args.rules), args.default)


def _group_texts(documents: DataFrame, args: Namespace) -> DataFrame:
    """Group the documents whose word shingles are similar."""
    return jaccard_join(documents, args.width, args.threshold, args.count_links)


def _group_vectors(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Group the embeddings whose cosine reaches a threshold."""
    return deduplicate_embeddings(embeddings, args.threshold)


def _encode(documents: DataFrame, args: Namespace) -> DataFrame:
    """Encode texts with a SentencePiece model, with the source bytes of every piece."""
    return encode_pieces(documents, args.tokenizer)


def _decode(encoded: DataFrame, args: Namespace) -> DataFrame:
    """Turn SentencePiece ids back into text."""
    return decode_pieces(encoded, args.tokenizer)


def _pack(documents: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    return pack_documents(documents, args.tokenizer, args.end_id, args.tiers)


def _shard(documents: DataFrame, args: Namespace) -> DataFrame:
    """Deal documents into shards of equal row counts that keep linked ones together."""
    links = (
        documents.sparkSession.read.parquet(args.links)
        if args.links
        else link_exact_duplicates(documents)
    )
    return shard_documents(documents, links, args.shards)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tablehaul.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Command) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        added.set_defaults(run=run)
        added.add_argument("input", help="the Parquet table to read")
        added.add_argument("output", help="a folder that does not exist yet")
        added.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        return added

    command(_clean_lines)
    for training in map(command, (_train_quality, _train_katz)):
        training.add_argument(
            "--order", type=int, default=3, help="words in the longest n-grams"
        )

    lexicon = command(_train_toxicity)
    lexicon.add_argument(
        "--labels", required=True, help="a table of doc_id and toxic, 0 or 1"
    )
    lexicon.add_argument(
        "--terms",
        nargs="+",
        default=[],
        help="terms that count as abuse whatever the labels say",
    )

    scorers = {
        run: command(run) for run in (_judge_quality, _score_katz, _score_toxicity)
    }
    for scoring in scorers.values():
        scoring.add_argument(
            "--model", required=True, help="the output of the matching train command"
        )
    scorers[_judge_quality].add_argument("--quantile", type=float, default=QUANTILE)
    scorers[_judge_quality].add_argument(
        "--tolerance", type=float, default=TOLERANCE, help="times the quantile"
    )

    urls = command(_filter_urls)
    urls.add_argument(
        "--rules", required=True, help="a table of host, path and verdict"
    )
    urls.add_argument(
        "--default",
        choices=[ALLOW, BLOCK],
        default=ALLOW,
        help="the verdict where no rule fits",
    )

    texts = command(_group_texts)
    texts.add_argument("--width", type=int, default=5, help="words in a shingle")
    texts.add_argument(
        "--threshold",
        type=float,
        default=0.8,
        help="the least Jaccard similarity of a link",
    )
    texts.add_argument(
        "--count-links",
        action="store_true",
        help="verify all candidates and count each one's links",
    )
    command(_group_vectors).add_argument(
        "--threshold", type=float, default=0.9, help="the least cosine of a link"
    )

    for coding in map(command, (_encode, _decode)):
        coding.add_argument(
            "--tokenizer", required=True, help="a local SentencePiece model"
        )

    packing = command(_pack)
    packing.add_argument(
        "--tokenizer", required=True, help="a local file of the tokenizers library"
    )
    packing.add_argument(
        "--end-id", type=int, required=True, help="the id that follows each document"
    )
    packing.add_argument(
        "--tiers", type=int, nargs="+", default=TIERS, help="the context sizes"
    )

    sharding = command(_shard)
    sharding.add_argument("--shards", type=int, required=True)
    sharding.add_argument(
        "--links",
        help="a table of doc_id and other_id; by default equal texts are linked",
    )
    return parser
