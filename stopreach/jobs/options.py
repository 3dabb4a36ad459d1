"""Shared command-line options and helpers for loading the inputs they specify."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from stopreach.functions.colour import STANDARD_LEGEND, Legend
from stopreach.functions.grid import SCORING_CELL_DEG, ScoringGrid
from stopreach.sources import schemas, tables
from stopreach.sources.deliveries import read_image_files

# Area ID assigned to all input when a job runs on a single bounding box.
SINGLE_AREA_ID = 1


def area_parser(
    job_name: str, description: str, needs_population: bool = False
) -> ArgumentParser:
    """Create a parser with ``--output`` and the mutually exclusive ``--areas`` and ``--box`` options."""
    parser = ArgumentParser(prog=f"stopreach {job_name}", description=description)
    parser.add_argument("--output", required=True, help="folder for the results")
    area_group = parser.add_mutually_exclusive_group(required=True)
    area_group.add_argument("--areas", help="Parquet table of study areas")
    box_fields = (
        "WEST",
        "EAST",
        "SOUTH",
        "NORTH",
        *(["PEOPLE"] if needs_population else []),
    )
    area_group.add_argument(
        "--box",
        nargs=len(box_fields),
        type=float,
        metavar=box_fields,
        help="one area that holds all input",
    )
    return parser


def add_map_options(parser: ArgumentParser) -> None:
    """Add the options for jobs that read density maps."""
    parser.add_argument("--maps", required=True, help="a PNG file or a folder of them")
    parser.add_argument(
        "--convert",
        action="store_true",
        help="also accept JPEG and other formats that Spark decodes",
    )
    parser.add_argument(
        "--palette",
        help="Parquet table of the legend's colours (default: the standard legend)",
    )


def add_compress_option(parser: ArgumentParser) -> None:
    """Add the ``--compress`` flag for gzipped JSON Lines output."""
    parser.add_argument(
        "--compress",
        action="store_true",
        help="write the JSON lines with gzip, for large inputs",
    )


def add_scoring_options(parser: ArgumentParser) -> None:
    """Add the options for jobs that score points."""
    parser.add_argument(
        "--feed",
        required=True,
        help="JSON lines: rows of the stop feed, or with --box its raw lines",
    )
    parser.add_argument(
        "--cell-size",
        type=float,
        default=SCORING_CELL_DEG,
        help="in degrees (default: %(default)s)",
    )
    parser.add_argument(
        "--ring",
        type=int,
        default=0,
        help="also use stops up to this many cells away (default: 0)",
    )
    parser.add_argument(
        "--floor",
        action="store_true",
        help="give positions west or south of the box their own cells",
    )


def get_single_area_id(args: Namespace) -> int | None:
    """Return the area ID to assign to all input if ``--box`` is set, otherwise ``None``."""
    return SINGLE_AREA_ID if args.box else None


def build_scoring_grid(args: Namespace) -> ScoringGrid:
    """Build the grid from the scoring options, exiting if they are invalid."""
    try:
        return ScoringGrid(args.cell_size, args.ring, args.floor)
    except ValueError as error:
        raise SystemExit(str(error)) from error


def read_map_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the image files specified by ``--maps``."""
    return read_image_files(spark, args.maps, get_single_area_id(args), args.convert)


def read_legend(spark: SparkSession, args: Namespace) -> Legend:
    """Read the legend specified by ``--palette``, defaulting to the standard legend."""
    return tables.read_legend(spark, args.palette) if args.palette else STANDARD_LEGEND


def read_areas(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the ``--areas`` table, or build a single-area DataFrame from ``--box``."""
    schema = schemas.TABLES["study_areas"]
    if not args.box:
        return spark.read.schema(schema).parquet(args.areas)
    west, east, south, north, *population_args = args.box
    if not (-180 <= west < east <= 180 and -90 <= south < north <= 90):
        raise SystemExit(
            "--box needs WEST < EAST within ±180 and SOUTH < NORTH within ±90."
        )
    total_population = int(population_args[0]) if population_args else 0
    return spark.createDataFrame(
        [(SINGLE_AREA_ID, None, west, east, south, north, total_population, None)],
        schema,
    )
