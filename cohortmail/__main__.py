from cohortmail.cli import main

raise SystemExit(main())
