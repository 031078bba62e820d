"""LLM prompts, and fallback description templates for when no provider responds.

The expressions read the product columns ``title``, ``product_type``, ``vendor`` and ``features``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    lit,
    struct,
    to_json,
)

from shelfwright.functions.text import escape_html, fill_template

# Product attributes included in the prompt, as (label, column, default if null).
PROMPT_LINES = (
    ("Product", "title", "Unknown Product"),
    ("Category", "product_type", "General"),
    ("Vendor", "vendor", "Unknown Vendor"),
    ("Features", "features", "N/A"),
)

# Sampling parameters and target word count for each request.
MAX_TOKENS = 300
TEMPERATURE = 0.7
MIN_WORDS, MAX_WORDS = 150, 200

SYSTEM_MESSAGE = "Act as the e-commerce copywriter of an online shop."
PROMPT = (
    "Write the shop page text for this item, so that search engines and shoppers find it.\n\n"
    "{product_info}\n\n"
    f"Use {MIN_WORDS}-{MAX_WORDS} words. Work in natural keywords, say what benefits the buyer "
    "gets, keep the tone persuasive and close with a call to action."
)

# Fallback template placeholders and their defaults for null values.
TEMPLATE_DEFAULTS = {
    "title": "product",
    "vendor": "our trusted vendor",
    "product_type": "General",
}

SHORT_TEMPLATE = "Meet the {title} from {vendor}. Get yours now."

# Meets the target word count for generated copy and avoids claims the data may not support.
LONG_TEMPLATE = (
    "<p>Meet the {title} from {vendor}, now part of our {product_type} range. If you have been "
    "comparing options and want to settle on one, this is a good place to stop and take a closer "
    "look. We list what the maker tells us, plainly, so that you can judge for yourself how it "
    "fits your home, your work or your plans.</p> "
    "<p>Think about where you would use it first, and how often you would reach for it after "
    "that. Perhaps it replaces something that has served its time, or perhaps it is a present "
    "for someone whose taste you know well. Either way, choosing from your own chair is easy: "
    "you can take your time, check the details on this page and come back whenever you like.</p> "
    "<p>You will find more from {vendor} in our shop, should you want something to go with it. "
    "Ready to enjoy it? Add it to your basket today.</p>"
)


def prompt_values() -> list[Column]:
    """Return the four prompt inputs with defaults for nulls. Empty strings are preserved."""
    return [coalesce(column, lit(default)) for _, column, default in PROMPT_LINES]


def product_info() -> Column:
    """Format the product attributes as ``label: value`` lines."""
    labels = (lit(f"{label}: ") for label, _, _ in PROMPT_LINES)
    return concat_ws("\n", *map(concat, labels, prompt_values()))


def prompt(template: str = PROMPT) -> Column:
    """Render the prompt by filling the ``{product_info}`` placeholder in ``template``."""
    return fill_template(template, {"product_info": product_info()})


def build_chat_request(user_message: Column, model: str) -> Column:
    """Build the JSON body of a chat completion request."""

    def build_message(role: str, content: Column) -> Column:
        return struct(lit(role).alias("role"), content.alias("content"))

    messages = array(
        build_message("system", lit(SYSTEM_MESSAGE)),
        build_message("user", user_message),
    )
    return to_json(
        struct(
            lit(model).alias("model"),
            messages.alias("messages"),
            lit(MAX_TOKENS).alias("max_tokens"),
            lit(TEMPERATURE).alias("temperature"),
        )
    )


def template_description(template: str = SHORT_TEMPLATE) -> Column:
    """Render the fallback description, escaping supplier values since the output is HTML."""
    substitutions = {
        column: escape_html(coalesce(column, lit(default)))
        for column, default in TEMPLATE_DEFAULTS.items()
    }
    return fill_template(template, substitutions)
