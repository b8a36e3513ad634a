"""Password hashing in the staff collection's format: unsalted SHA-256 as lowercase hex.

SHA-256 is fast by design, so it is only safe for long random secrets, not user-chosen passwords.
"""

import hashlib
import secrets
import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, pandas_udf, sha2

SECRET_ALPHABET = string.ascii_letters + string.digits + string.punctuation
SECRET_LENGTH = 12


def hash_password(secret: Column | str) -> Column:
    return sha2(secret, 256)


def random_password_hash(length: int = SECRET_LENGTH) -> Column:
    """Generate a secret per row with the executor's secure random source and return its hash.

    Spark's built-in random functions are predictable from a seed that is visible in query plans.
    The secret is generated and hashed inside the UDF, so the plaintext never reaches a query plan,
    shuffle file or log. The expression is nondeterministic: materialize the result before reusing
    it.
    """

    @pandas_udf("string")
    def generate_and_hash(lengths: pd.Series) -> pd.Series:
        plaintexts = (
            "".join(secrets.choice(SECRET_ALPHABET) for _ in range(n)) for n in lengths
        )
        return pd.Series(
            [hashlib.sha256(secret.encode()).hexdigest() for secret in plaintexts]
        )

    return generate_and_hash.asNondeterministic()(lit(length))
