"""Normalization and validation of phone numbers, email addresses and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.text import ascii_lower

MIN_PHONE_LENGTH = 8

_HOST = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"


def compose_phone(area_code: Column, number: Column) -> Column:
    """Concatenate the area code and number with a hyphen, or return null if either is null."""
    return F.concat(area_code, F.lit("-"), number)


def phone_key(phone: Column) -> Column:
    """Normalize a phone number to digits only, or return null if it has too few digits."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_LENGTH, digits)


def mail_key(mail: Column) -> Column:
    """Trim and lowercase an email address for matching, or return null if it has no ``@``."""
    return F.when(mail.contains("@"), ascii_lower(F.trim(mail)))


def web_key(web: Column) -> Column:
    """Normalize a URL to its host and path, or return null if it is invalid."""
    return F.when(
        is_valid_website(web),
        F.regexp_replace(
            ascii_lower(F.trim(web)), r"\A(?:https?://)?(?:www\.)?|/\z", ""
        ),
    )


def is_valid_phone(phone: Column) -> Column:
    """Check that a value is a phone number, not a placeholder. Like the other validators, never returns null."""
    return phone_key(phone).isNotNull()


def is_valid_email(mail: Column) -> Column:
    """Check whether a value is exactly one email address."""
    return mail.isNotNull() & F.trim(mail).rlike(rf"\A[A-Za-z0-9._%+-]++@{_HOST}\z")


def is_valid_website(web: Column) -> Column:
    """Check whether a value is a hostname with an optional scheme and path."""
    return web.isNotNull() & F.trim(web).rlike(rf"(?i)\A(?:https?://)?{_HOST}(?:/|\z)")
