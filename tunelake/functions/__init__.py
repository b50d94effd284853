"""Column expressions shared by batch jobs, streams and reports. All run inside the JVM."""
