"""Command-line interface for the corpus operators: `python -m reelsync.llm <job> --input ... --output ...`."""

import argparse
import json
from collections.abc import Callable, Sequence
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame

from reelsync.llm.bpe import Tokenizer, decode, encode
from reelsync.llm.chat import format_conversations
from reelsync.llm.exact_dedup import drop_exact_duplicates
from reelsync.llm.fingerprints import with_fingerprints
from reelsync.llm.language import train_language_model, with_language
from reelsync.llm.licenses import with_licenses
from reelsync.llm.manifest import Manifest
from reelsync.llm.mixing import mix_sources, compute_sampling_rates
from reelsync.llm.near_dedup import NearDedupConfig, drop_near_duplicates
from reelsync.llm.periodic import MIN_REPEATS, with_periodic_runs
from reelsync.llm.quality import drop_low_quality, train_quality_model
from reelsync.llm.secret_scan import with_secrets
from reelsync.llm.simhash import SimHashConfig, drop_simhash_duplicates
from reelsync.session import create_session


def _load_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text())


_OPTIONS = {
    "rank_file": {
        "help": "a .tiktoken file on this machine (by default the multilingual one in TOKENIZER_DIR)"
    },
    "tools": {
        "required": True,
        "type": _load_json_file,
        "help": "a JSON file with the argument schema of each tool",
    },
    "threshold": {
        "type": float,
        "default": NearDedupConfig.threshold,
        "help": "least similarity of a link (%(default)s)",
    },
    "keep": {
        "choices": ("smallest", "largest"),
        "default": "smallest",
        "help": "which id stays (%(default)s)",
    },
    "weights": {
        "type": _load_json_file,
        "help": "a JSON file with the weight of each source (the root of its size)",
    },
    "epochs": {
        "type": float,
        "default": 1.0,
        "help": "size of the mix over that of its sources (%(default)s)",
    },
    "seed": {"type": int, "default": 0},
    "labels": {"required": True, "help": "a Parquet table of (doc_id, quality)"},
    "max_distance": {
        "type": int,
        "default": SimHashConfig.max_distance,
        "help": "most bits that may differ (%(default)s)",
    },
    "min_repeats": {
        "type": int,
        "default": MIN_REPEATS,
        "help": "fewest repeats that make a run (%(default)s)",
    },
    "manifest": {"required": True, "help": "a folder that the manifest job wrote"},
    "extend": {
        "help": "an earlier manifest, whose documents the new one covers as well"
    },
}


def run_fingerprint(docs: DataFrame) -> DataFrame:
    """Add a weighted MinHash fingerprint of each text."""
    return with_fingerprints(docs)


def run_encode(docs: DataFrame, rank_file: str | None) -> DataFrame:
    """Replace each text with its token ids."""
    return encode(docs, Tokenizer(docs.sparkSession, rank_file)).drop("text")


def run_decode(rows: DataFrame, rank_file: str | None) -> DataFrame:
    """Replace token ids with their decoded bytes."""
    return decode(rows, Tokenizer(rows.sparkSession, rank_file)).drop(
        "token_ids", "packed_ids"
    )


def run_language(docs: DataFrame) -> DataFrame:
    """Train on the labelled documents and predict the language of every document."""
    return with_language(docs, train_language_model(docs))


def run_chat(messages: DataFrame, tools: dict) -> DataFrame:
    """Convert logged messages to canonical JSON, with tool calls linked, ordered and validated."""
    return format_conversations(messages, tools)


def run_near_dedup(docs: DataFrame, threshold: float) -> DataFrame:
    """Keep one document per cluster of near duplicates."""
    return drop_near_duplicates(docs, NearDedupConfig(threshold))


def run_exact_dedup(docs: DataFrame, keep: str) -> DataFrame:
    """Keep one document per distinct text."""
    return drop_exact_duplicates(docs, keep)


def run_mix(
    docs: DataFrame, weights: dict | None, epochs: float, seed: int
) -> DataFrame:
    """Upsample or downsample each source to its target weight and shuffle the documents."""
    return mix_sources(docs, compute_sampling_rates(docs, weights, epochs=epochs), seed)


def run_licenses(docs: DataFrame) -> DataFrame:
    """Add the licence notices detected in each text."""
    return with_licenses(docs)


def run_secrets(docs: DataFrame, rank_file: str | None) -> DataFrame:
    """Add the spans of the secrets detected in each text."""
    return with_secrets(docs, Tokenizer(docs.sparkSession, rank_file))


def run_quality(docs: DataFrame, labels: str) -> DataFrame:
    """Train on the labelled documents and drop documents predicted to be low quality."""
    return drop_low_quality(
        docs, train_quality_model(docs, docs.sparkSession.read.parquet(labels))
    )


def run_simhash_dedup(docs: DataFrame, max_distance: int) -> DataFrame:
    """Keep one document per cluster of SimHash fingerprints within a small Hamming distance."""
    return drop_simhash_duplicates(docs, SimHashConfig(max_distance))


def run_periodic_runs(docs: DataFrame, min_repeats: int) -> DataFrame:
    """Add the periodic runs of words in each text, and the text with the repeats removed."""
    return with_periodic_runs(docs, min_repeats)


def run_manifest(docs: DataFrame, extend: str | None) -> Manifest:
    """Build the Merkle manifest of the documents and print its root hash."""
    manifest = (
        Manifest.load(docs.sparkSession, extend).extended(docs)
        if extend
        else Manifest.of(docs)
    )
    print(manifest.root())
    return manifest


def run_verify(docs: DataFrame, manifest: str) -> DataFrame:
    """Add each document's Merkle proof from a manifest and verify it against the root hash."""
    return Manifest.load(docs.sparkSession, manifest).verify(docs)


def run_missing(docs: DataFrame, manifest: str) -> DataFrame:
    """List the documents in a manifest that are missing or modified in the input."""
    return Manifest.load(docs.sparkSession, manifest).missing(docs)


JOBS: dict[str, Callable[..., DataFrame | Manifest]] = {
    "fingerprint": run_fingerprint,
    "encode": run_encode,
    "decode": run_decode,
    "language": run_language,
    "chat": run_chat,
    "near-dedup": run_near_dedup,
    "exact-dedup": run_exact_dedup,
    "mix": run_mix,
    "licenses": run_licenses,
    "secrets": run_secrets,
    "quality": run_quality,
    "simhash-dedup": run_simhash_dedup,
    "periodic-runs": run_periodic_runs,
    "manifest": run_manifest,
    "verify": run_verify,
    "missing": run_missing,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m reelsync.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the Parquet table to read"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the Parquet result"
        )
        _input_param, *options = signature(job).parameters
        for option in options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, input_path, output_path = map(options.pop, ("job", "input", "output"))
    result = JOBS[job_name](
        create_session(f"reelsync {job_name}").read.parquet(input_path), **options
    )
    save = result.save if isinstance(result, Manifest) else result.write.parquet
    save(output_path)
