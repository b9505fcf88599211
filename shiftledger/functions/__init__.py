"""Column expressions shared by the jobs; all are Spark built-ins, no Python UDFs."""

from .columns import (
    code_of,
    document_number,
    image_struct,
    mask_email,
    mask_phone,
    md5_index,
    order_image_json,
    overlaps,
    pay_multiplier,
    sha256_utf16le,
    year_month,
)
