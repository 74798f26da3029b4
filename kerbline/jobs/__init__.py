"""Jobs that maintain persisted tables. Each can be interrupted at any point and safely restarted."""
