"""Column expressions shared by the jobs. All use Spark built-ins, so they run entirely in the JVM."""
