"""Column expressions for parsing raw strings: JSON, numbers, timestamps and UTM parameters."""
