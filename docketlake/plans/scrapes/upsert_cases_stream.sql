-- uses: build_standard_cases
SELECT * FROM build_standard_cases
