"""Native column expressions for parsing log fields and transforming scores. All of them run in the JVM."""
