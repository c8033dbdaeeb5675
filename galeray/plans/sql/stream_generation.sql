SELECT * FROM build_generation
