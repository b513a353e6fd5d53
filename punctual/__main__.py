from punctual.cli import main

raise SystemExit(main())
