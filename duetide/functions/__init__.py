"""Business rules and parsing as native column expressions that run entirely in the JVM."""
