"""Render figures as SVG documents, one per row, using Spark string expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopreach.functions.colour import COLOUR_RAMP, ramp_colour

# Lengths in SVG units. The plot's top left corner is the origin.
_PLOT_SIZE = 640
_LEFT, _TOP, _RIGHT, _BOTTOM = 100, 70, 150, 70
_BAR_GAP, _BAR_WIDTH = 24, 20
_AXIS_TICKS = 5


def render_map_figure(title: Column, subtitle: Column, bar_label: Column) -> Column:
    """Render a map with axes and a colour bar from a row's bounds, size, value range, ``ticks`` and ``tiles``.

    Each tile has a position and size in cells, and the ``name`` of its PNG file relative to the figure.
    """
    projected_width = F.expr(
        "(east - west) * greatest(cos(radians((north + south) / 2)), 0.05)"
    )
    aspect_ratio = F.greatest(
        F.least(F.expr("north - south") / projected_width, F.lit(3.0)), F.lit(0.3)
    )
    height = (_PLOT_SIZE * aspect_ratio).cast("int")
    template = '<image x="%d" y="%d" width="%d" height="%d" preserveAspectRatio="none" href="%s.png"/>'
    tiles = F.transform(
        "tiles",
        lambda tile: _format_tag(
            template, *[tile[key] for key in ("x", "y", "width", "height", "name")]
        ),
    )
    map_svg = _format_tag(
        f'<svg width="{_PLOT_SIZE}" height="%1$d" viewBox="0 0 %2$d %3$d" preserveAspectRatio="none"'
        ' style="image-rendering:pixelated">\n<rect width="%2$d" height="%3$d" fill="#%4$06x"/>\n%5$s\n</svg>',
        height,
        F.col("width"),
        F.col("height"),
        ramp_colour(F.lit(0.0), F.col("low"), F.col("high")),
        F.concat_ws("\n", tiles),
    )
    return _svg_document(
        height,
        _heading(title, subtitle),
        map_svg,
        _x_axis(
            height,
            F.lit("Longitude"),
            _tick_labels(F.col("west"), F.col("east"), "%.3f"),
        ),
        _y_axis(
            height,
            F.lit("Latitude"),
            _tick_labels(F.col("south"), F.col("north"), "%.3f"),
        ),
        _colour_bar(height, bar_label, F.col("ticks.tick_label").cast("array<string>")),
    )


def render_histogram_figure(
    title: Column, subtitle: Column, x_label: str, y_label: str, log_scale: Column
) -> Column:
    """Render a histogram from a row's ``counts`` (not all 0) of equal-width bins from ``low`` to ``high``."""
    height = F.lit(_PLOT_SIZE * 5 // 8)

    def scale_count(count: Column) -> Column:
        return F.when(log_scale, F.log1p(count)).otherwise(count)

    y_max = scale_count(F.array_max("counts"))
    bar_width = _PLOT_SIZE / F.size("counts")

    def render_bar(count: Column, index: Column) -> Column:
        bar_height = height * scale_count(count) / y_max
        template = '<rect x="%.1f" y="%.1f" width="%.1f" height="%.1f" fill="rgb({},{},{})"><title>%d</title></rect>'
        return _format_tag(
            template.format(*COLOUR_RAMP[0]),
            index * bar_width + 1,
            height - bar_height,
            bar_width - 2,
            bar_height,
            count,
        )

    y_ticks = F.transform(
        _tick_values(F.lit(0.0), y_max),
        lambda tick: F.when(log_scale, F.expm1(tick)).otherwise(tick),
    )
    return _svg_document(
        height,
        _heading(title, subtitle),
        F.concat_ws("\n", F.transform("counts", render_bar)),
        _x_axis(
            height, F.lit(x_label), _tick_labels(F.col("low"), F.col("high"), "%.1f")
        ),
        _y_axis(
            height,
            F.lit(y_label),
            F.transform(y_ticks, lambda tick: _format_tag("%.1f", tick)),
        ),
    )


def _format_tag(template: str, *values: Column) -> Column:
    return F.format_string(template, *values)


def _escape_xml(text: Column) -> Column:
    text = F.regexp_replace(text, r"[\x00-\x1f]", " ")
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _svg_document(height: Column, *elements: Column) -> Column:
    width = _LEFT + _PLOT_SIZE + _RIGHT
    header = _format_tag(
        f'<svg xmlns="http://www.w3.org/2000/svg" width="{width}" height="%1$d"'
        f' viewBox="-{_LEFT} -{_TOP} {width} %1$d" font-family="sans-serif" font-size="13">\n'
        f'<rect x="-{_LEFT}" y="-{_TOP}" width="{width}" height="%1$d" fill="white"/>',
        height + _TOP + _BOTTOM,
    )
    return F.concat_ws("\n", header, *elements, F.lit("</svg>\n"))


def _heading(title: Column, subtitle: Column) -> Column:
    template = (
        '<text y="-38" font-size="18">%s</text>\n<text y="-16" fill="#555">%s</text>'
    )
    return _format_tag(template, _escape_xml(title), _escape_xml(subtitle))


def _tick_values(low: Column, high: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(_AXIS_TICKS)),
        lambda i: low + (high - low) * i / _AXIS_TICKS,
    )


def _tick_labels(low: Column, high: Column, label_format: str) -> Column:
    return F.transform(
        _tick_values(low, high), lambda value: _format_tag(label_format, value)
    )


def _render_ticks(template: str, labels: Column, start: Column, end: Column) -> Column:
    """Format ``template`` with each tick's position and label, evenly spaced from ``start`` to ``end``."""
    spacing = (end - start) / (F.size(labels) - 1)
    return F.concat_ws(
        "\n",
        F.transform(
            labels, lambda label, i: _format_tag(template, start + i * spacing, label)
        ),
    )


def _x_axis(height: Column, name: Column, labels: Column) -> Column:
    tick_template = (
        '<path d="M%1$.1f 0v6" stroke="#555"/><text x="%1$.1f" y="22">%2$s</text>'
    )
    return _format_tag(
        f'<g transform="translate(0 %d)" text-anchor="middle">\n<path d="M0 0H{_PLOT_SIZE}" stroke="#555"/>\n%s\n'
        f'<text x="{_PLOT_SIZE // 2}" y="50">%s</text>\n</g>',
        height,
        _render_ticks(tick_template, labels, F.lit(0), F.lit(_PLOT_SIZE)),
        name,
    )


def _y_axis(height: Column, name: Column, labels: Column) -> Column:
    tick_template = '<path d="M0 %1$.1fh-6" stroke="#555"/><text x="-10" y="%1$.1f" dy="4" text-anchor="end">%2$s</text>'
    axis_line = _format_tag('<path d="M0 0V%d" stroke="#555"/>', height)
    return F.concat_ws(
        "\n",
        axis_line,
        _render_ticks(tick_template, labels, height, F.lit(0)),
        _vertical_label(name, 20 - _LEFT, height),
    )


def _colour_bar(height: Column, name: Column, labels: Column) -> Column:
    left = _PLOT_SIZE + _BAR_GAP
    right = _PLOT_SIZE + _BAR_GAP + _BAR_WIDTH
    gradient_stops = "".join(
        f'<stop offset="{i / 2}" stop-color="rgb({r},{g},{b})"/>'
        for i, (r, g, b) in enumerate(COLOUR_RAMP)
    )
    bar = _format_tag(
        f'<linearGradient id="ramp" x1="0" y1="1" x2="0" y2="0">{gradient_stops}</linearGradient>\n'
        f'<rect x="{left}" width="{_BAR_WIDTH}" height="%d" fill="url(#ramp)"/>',
        height,
    )
    tick_template = (
        f'<path d="M{right} %1$.1fh6" stroke="#555"/>'
        f'<text class="bar" x="{right + 10}" y="%1$.1f" dy="4">%2$s</text>'
    )
    return F.concat_ws(
        "\n",
        bar,
        _render_ticks(tick_template, labels, height, F.lit(0)),
        _vertical_label(name, _PLOT_SIZE + _RIGHT - 16, height),
    )


def _vertical_label(text: Column, x: int, height: Column) -> Column:
    return _format_tag(
        f'<text transform="translate({x} %.1f) rotate(-90)" text-anchor="middle">%s</text>',
        height / 2,
        text,
    )
