"""Replacing personal data by keyed surrogates, in built-in functions only. Start at ``replacing.pseudonymise``."""
