"""Column functions: code cleaning, name normalisation, prevalence measures and JSON typing."""

from .codes import (
    code5,
    code_as_string,
    code_prefix,
    digits_or_null,
    norm_name,
    pad_code,
    strip_footnotes,
    upper_key,
)
from .measures import prevalence, prevalence_category, prevalence_label
